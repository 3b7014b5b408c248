"""Column expressions that map groups and services to congregations."""

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit

from flockhouse.codes import CONGREGATIONS, LANGUAGE_CONGREGATIONS
from flockhouse.functions.logic import first_match
from flockhouse.functions.text import contains_any


def congregation_key_from_tag(tag: Column) -> Column:
    """Return the key of the language congregation whose code prefixes `tag` (case- and whitespace-sensitive)."""
    return first_match(
        (tag.startswith(cong.code), cong.key) for cong in LANGUAGE_CONGREGATIONS
    )


def congregation_key_from_service(service_name: Column) -> Column:
    """Return the lowest key among the congregations whose `service_hints` match the service name."""
    return first_match(
        (contains_any(service_name, cong.service_hints), cong.key)
        for cong in CONGREGATIONS
    )


def congregation_label() -> Column:
    """Map `congregation_key` to a `congregation_label` column. A null key yields a null label."""
    label_map = create_map(
        *(lit(item) for cong in CONGREGATIONS for item in (cong.key, cong.label))
    )
    return label_map[col("congregation_key")].alias("congregation_label")
