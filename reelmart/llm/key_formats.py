"""Detect private keys and signed tokens by their structure, rejecting candidates with inconsistent lengths."""

import json
import re

# The DER tags of the members of each private key's outer sequence: 02 integer, 04 octet string, 30 sequence, and
# the optional a0, a1 and 81. Public keys and certificates end in a bit string (03), so they match none of these.
DER_LAYOUTS = {
    "rsa_key": rb"\x02{9}\x30?",
    "dsa_key": rb"\x02{6}",
    "ec_key": rb"\x02\x04\xa0?\xa1?",
    "pkcs8_key": rb"\x02\x30\x04\xa0?\x81?",
    "encrypted_key": rb"\x30\x04",
}
_INTEGER, _OBJECT_ID, _SEQUENCE = 0x02, 0x06, 0x30
# OID 1.2.840.113549.1, the common prefix of the password-based encryption schemes.
_PKCS_ARC = bytes.fromhex("2a864886f70d01")
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths in bytes per JSON Web Signature algorithm. An RSA signature is as long as its key.
SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{family}{bits}": range(128, 1025, 64)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
}


def private_key_kind(data: bytes) -> str | None:
    """Return the type of private key that ``data`` encodes, or None. DER keys must have no trailing bytes."""
    try:
        return (
            _openssh_kind(data) if data.startswith(_OPENSSH_MAGIC) else _der_kind(data)
        )
    except ValueError:
        return None


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Check whether the signature length matches the signing algorithm declared in the token header."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and len(signature) in SIGNATURE_BYTES.get(
        str(fields.get("alg")), ()
    )


class _ByteReader:
    """Sequential byte reader. Reading past the end raises ``ValueError``."""

    def __init__(self, data: bytes):
        self.rest = memoryview(data)

    def take(self, count: int) -> memoryview:
        if count > len(self.rest):
            raise ValueError("a length points past the end")
        chunk, self.rest = self.rest[:count], self.rest[count:]
        return chunk

    def number(self, width: int) -> int:
        return int.from_bytes(self.take(width))

    def sized(self) -> memoryview:
        return self.take(self.number(4))


def _parse_der_members(data: bytes) -> list[tuple[int, memoryview]]:
    reader, members = _ByteReader(data), []
    while reader.rest:
        tag, length = reader.number(1), reader.number(1)
        members.append(
            (
                tag,
                reader.take(reader.number(length - 0x80) if length > 0x7F else length),
            )
        )
    return members


def _der_kind(data: bytes) -> str | None:
    if not data or data[0] != _SEQUENCE:
        return None
    [(_, body)] = _parse_der_members(data)
    members = _parse_der_members(body)
    tags = bytes(tag for tag, _ in members)
    kind = next(
        (kind for kind, layout in DER_LAYOUTS.items() if re.fullmatch(layout, tags)),
        None,
    )
    if kind is None or tags[0] == _INTEGER and members[0][1] not in (b"\0", b"\1"):
        return None
    if kind in ("pkcs8_key", "encrypted_key"):
        (tag, algorithm), *_ = _parse_der_members(members[tags.index(_SEQUENCE)][1])
        if (
            tag != _OBJECT_ID
            or kind == "encrypted_key"
            and algorithm[: len(_PKCS_ARC)] != _PKCS_ARC
        ):
            return None
    return kind


def _openssh_kind(data: bytes) -> str | None:
    reader = _ByteReader(data[len(_OPENSSH_MAGIC) :])
    cipher = reader.sized()
    _kdf_name = reader.sized()
    _kdf_options = reader.sized()
    key_types = [_ByteReader(reader.sized()).sized() for _ in range(reader.number(4))]
    private_section = _ByteReader(reader.sized())
    # When unencrypted, the private section starts with two identical check integers.
    is_valid = cipher != b"none" or private_section.number(4) == private_section.number(
        4
    )
    return "openssh_key" if key_types and is_valid else None
