"""Order MinHash: fingerprints whose similarity decreases with edit distance (Marçais et al., 2019).

A k-mer is a token n-gram tagged with its occurrence number in the text. Each signature entry takes the smallest
few k-mers under one permutation of their hashes, sorts them by position, and hashes that tuple. Moved and repeated
passages therefore change the fingerprint even when the set of k-mers is unchanged.

The permutations are rotations of a single hash ring. Each is uniformly random, yet a text needs only two sorts
regardless of signature length. The signature is computed per row by a single built-in expression.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.corpus import let

# Matches words in chunks of up to 16 characters, or single characters in Chinese and Japanese, which have no spaces.
TOKEN_PATTERN = r"[^\x00-\x20\u3000-\u9FFF]{1,16}|[\u3001-\u9FFF]"


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``entries`` hashes, each covering ``tuple_size`` k-mers of ``kmer_tokens`` tokens."""

    kmer_tokens: int = 3
    tuple_size: int = 2
    entries: int = 64

    def signature(self, text: Column) -> Column:
        """Compute the full text's signature as an integer array. Null, empty and blank texts share one signature."""
        tokens = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0
        )
        return let(
            let(let(tokens, self._sorted_kmers), _rehash_repeated_kmers),
            self._hash_tuples,
        )

    def _sorted_kmers(self, tokens: Column) -> Column:
        """Return one k-mer per token, sorted by hash. Trailing k-mers are shorter, and empty input yields one."""

        def build_kmer(start: Column) -> Column:
            return _pack_kmer(
                F.hash(
                    *(
                        F.get(tokens, start + offset)
                        for offset in range(self.kmer_tokens)
                    )
                ),
                start,
            )

        return F.sort_array(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(tokens) - 1, F.lit(0))),
                build_kmer,
            )
        )

    def _hash_tuples(self, ring: Column) -> Column:
        def hash_tuple(start_index: Column) -> Column:
            min_kmers = (
                ring[(start_index + offset) % F.size(ring)]
                for offset in range(self.tuple_size)
            )
            by_start = F.array(
                *(
                    F.struct(
                        _kmer_start(kmer).alias("start"), _kmer_hash(kmer).alias("hash")
                    )
                    for kmer in min_kmers
                )
            )
            return F.hash(F.sort_array(by_start)["hash"])

        origins = ", ".join(
            f"{entry * 2**64 // self.entries - 2**63}L" for entry in range(self.entries)
        )
        return F.transform(
            F.transform(F.expr(f"array({origins})"), lambda x: _count_below(ring, x)),
            hash_tuple,
        )


def fingerprint_documents(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``signature``. Equal texts get equal signatures; null is treated as empty."""
    return docs.select("doc_id", hasher.signature(F.col("text")).alias("signature"))


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of entries that match between two signatures, from 0 to 1."""
    return F.size(
        F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
    ) / F.size(left)


def as_hex(signature: Column) -> Column:
    """Encode a signature as a hex string with eight digits per entry."""
    digits = F.transform(
        signature,
        lambda entry: F.lpad(F.hex(entry.cast("long").bitwiseAND(2**32 - 1)), 8, "0"),
    )
    return F.concat_ws("", digits)


def _pack_kmer(hash_value: Column, start: Column) -> Column:
    """Pack a k-mer's hash (high bits) and start position into a long, which sorts several times faster than a pair."""
    return F.shiftleft(hash_value.cast("long"), 32).bitwiseOR(start)


def _kmer_hash(kmer: Column) -> Column:
    return F.shiftright(kmer, 32)


def _kmer_start(kmer: Column) -> Column:
    return kmer.bitwiseAND(2**32 - 1)


def _rehash_repeated_kmers(kmers: Column) -> Column:
    """Rehash each duplicate in a sorted k-mer array with its occurrence number, then sort again."""

    def rehash_duplicate(kmer: Column, index: Column) -> Column:
        occurrence = index - _count_below(kmers, kmer - _kmer_start(kmer))
        is_duplicate = _kmer_hash(F.get(kmers, index - 1)) == _kmer_hash(kmer)
        return F.when(
            is_duplicate,
            _pack_kmer(F.hash(_kmer_hash(kmer), occurrence), _kmer_start(kmer)),
        ).otherwise(kmer)

    return F.sort_array(F.transform(kmers, rehash_duplicate))


def _count_below(sorted_kmers: Column, target: Column) -> Column:
    """Count the sorted k-mers less than ``target`` using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_kmers, candidate - 1) < target, candidate).otherwise(
            count
        )

    return F.aggregate(
        F.sequence(F.ceil(F.log2(F.size(sorted_kmers))).cast("int"), F.lit(0)),
        F.lit(0),
        search_step,
    )
