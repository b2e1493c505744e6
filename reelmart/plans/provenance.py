"""Load provenance for downstream jobs: the rule set used and the ledgers of the fact tables."""

from collections.abc import Iterable

from reelmart.plans.ledgers import RENTAL_LEDGER, init_ledgers
from reelmart.sources.source import Source
from reelmart.star.rules import DEFAULT, RULE_SETS, Rules
from reelmart.star.schema import DIM_CUSTOMER, FACT_RENTAL, TABLES
from reelmart.storage.warehouse import Change, Warehouse


def record_provenance(change: Change, source: Source, rules: Rules = DEFAULT) -> None:
    """Record the rule set on the tables a change built from the full ``source``, and initialize missing ledgers."""
    if needs_ledgers(change.after, rules) and RENTAL_LEDGER.name not in change.after:
        init_ledgers(change, source)
    for name in list(change.after):
        change.mark(name, rules=rules.name)


def needs_ledgers(table_names: Iterable[str], rules: Rules) -> bool:
    """Return whether the load supports incremental updates. Strict loads don't, as members depend on parent rows."""
    return rules is DEFAULT and FACT_RENTAL.name in table_names


def get_stored_rules(warehouse: Warehouse, name: str = DIM_CUSTOMER.name) -> Rules:
    """Return the rule set a table was loaded with, or the default if the table doesn't exist."""
    return RULE_SETS[warehouse.marks(name).get("rules", DEFAULT.name)]


def require_rules(
    warehouse: Warehouse, rules: Rules, table_names: Iterable[str] = TABLES
) -> None:
    """Raise ``ValueError`` if any table was loaded with a different rule set, as rule sets must never be mixed."""
    for name in table_names:
        if (
            stored_rules := warehouse.marks(name).get("rules", rules.name)
        ) != rules.name:
            raise ValueError(
                f"{name} at {warehouse.location} was loaded by the {stored_rules} rules; load it again in full"
            )
