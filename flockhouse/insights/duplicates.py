"""Entity resolution for people with duplicate registrations.

There are no pairwise comparisons. Each rule generates a few match keys per registration, registrations that share a
key are linked to their lowest id, and each connected component represents one person. The cost therefore scales
with the number of people rather than pairs, even if a third of them share a name.

A name alone is not enough to match, since names are not unique. Neither is surname plus birthdate, which twins share.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    left,
    lit,
    nullif,
    overlay,
    sequence,
    transform,
    when,
    xxhash64,
)

from flockhouse import codes
from flockhouse.functions.dates import to_date_key, leading_date_key
from flockhouse.functions.text import fold_name
from flockhouse.operators.graphs import connected_components
from flockhouse.operators.ranking import RowOrdering, deduplicate_by_key
from flockhouse.operators.skew import skew_join
from flockhouse.operators.tables import union_by_name
from flockhouse.schema.model import Table
from flockhouse.schema.raw import USERS
from flockhouse.schema.star import DIM_MEMBER, FACT_CG_ATTENDANCE
from flockhouse.session import cut_lineage
from flockhouse.star.model import Star

SAME_NAME = "same name and birthdate"
SHORT_NAME = "short first name"
SURNAME_TYPO = "misspelt surname"
SHARED_GROUP = "same name and group"

MIN_NICKNAME_LENGTH = 3
MIN_FUZZY_SURNAME_LENGTH = 5
# Placeholder entered when a form requires a birthdate and it is unknown.
PLACEHOLDER_BIRTHDATE = date(1900, 1, 1)

# Survivorship order for choosing a person's canonical registration.
_REGISTRATION_PREFERENCE = RowOrdering(
    greatest=("is_active", "has_congregation", "created_at", "registration")
)
_ATTENDANCE_PREFERENCE = RowOrdering(
    greatest=("attended",), then_smallest=("user_role",)
)


def match_duplicate_people(star: Star) -> DataFrame:
    """Return one row per registration for each person with multiple registrations.

    `person_key` is the person's lowest `member_key` and `registrations` is their registration count. `evidence`
    lists the rules that matched this registration to another.
    """
    users_df = cut_lineage(_normalize_users(star.raw["raw_users"], star.as_of))
    with_dob_df = users_df.filter(col("birth_key").isNotNull())
    group_edges_df = _match_shared_group(users_df, star.raw["raw_group_membership"])
    edges_df = cut_lineage(
        union_by_name(
            [
                _match_same_name(with_dob_df),
                _match_short_name(with_dob_df),
                _match_surname_typo(with_dob_df),
                group_edges_df,
            ]
        )
    )
    components_df = connected_components(
        edges_df.select(col("member_key").alias("a"), col("lowest").alias("b"))
    )
    matched_rules = array_join(array_sort(collect_set("rule")), "; ")
    return (
        components_df.withColumnsRenamed(
            {"node": "member_key", "component": "person_key", "size": "registrations"}
        )
        .join(users_df.select("member_key", "full_name", "birthdate"), "member_key")
        .join(
            edges_df.groupBy("member_key").agg(matched_rules.alias("evidence")),
            "member_key",
        )
    )


def merge_duplicate_members(star: Star) -> Star:
    """Return the star with all member references mapped to a canonical `member_key`, so each person counts once."""
    key_mapping_df = cut_lineage(
        match_duplicate_people(star).select("member_key", "person_key")
    )

    def remap_member_key(df: DataFrame, key_col: str) -> DataFrame:
        joined_df = df.join(key_mapping_df.toDF(key_col, "person_key"), key_col, "left")
        return joined_df.withColumn(key_col, coalesce("person_key", key_col)).select(
            *df.columns
        )

    def merge_duplicates(table: Table, df: DataFrame) -> DataFrame:
        if table == DIM_MEMBER:
            registrations_df = remap_member_key(
                df.withColumns(_ranking_columns()), "member_key"
            )
            return deduplicate_by_key(
                registrations_df, table.key, _REGISTRATION_PREFERENCE
            ).select(*df.columns)
        for field in table.fields:
            if field.points_to in (USERS, DIM_MEMBER):
                df = remap_member_key(df, field.name)
        return (
            deduplicate_by_key(df, table.key, _ATTENDANCE_PREFERENCE)
            if table == FACT_CG_ATTENDANCE
            else df
        )

    return star.mapped(merge_duplicates)


def _ranking_columns() -> dict[str, Column]:
    return {
        "is_active": col("user_status") == codes.ACTIVE,
        "has_congregation": col("congregation_key").isNotNull(),
        "registration": col("member_key"),
    }


def _normalize_users(users_df: DataFrame, as_of: date) -> DataFrame:
    """Normalize names, set `birth_key` to null for implausible birthdates, and drop users with no first name."""
    birth_key = leading_date_key("user_birthdate")
    is_valid_birthdate = (birth_key > to_date_key(PLACEHOLDER_BIRTHDATE)) & (
        birth_key <= to_date_key(as_of)
    )
    return users_df.select(
        col("user_id").alias("member_key"),
        concat_ws(" ", "user_first_name", "user_last_name").alias("full_name"),
        col("user_birthdate").alias("birthdate"),
        when(is_valid_birthdate, birth_key).alias("birth_key"),
        fold_name("user_first_name").alias("first"),
        fold_name("user_last_name").alias("last"),
        fold_name("user_nickname").alias("nickname"),
        fold_name("user_gender").alias("gender"),
        col("user_child").alias("is_child"),
        leading_date_key("user_created_at").alias("registered"),
    ).filter(col("first") != "")


def _match_same_name(users_df: DataFrame) -> DataFrame:
    """Match on birthdate and full name in either order, since many people write their surname first."""
    key_cols = ["birth_key", least("first", "last"), greatest("first", "last")]
    return _link_by_key(users_df, SAME_NAME, key_cols, is_convincing=lit(True))


def _match_short_name(users_df: DataFrame) -> DataFrame:
    """Match on birthdate and surname when one first name is a prefix or nickname of the other.

    Ambiguous short names are skipped, such as a 'Chris' that could refer to either of two twins.
    """
    first_name = col("first")
    variant_hash = col("form")
    prefix_lengths = sequence(
        least(lit(MIN_NICKNAME_LENGTH), F.length(first_name)), F.length(first_name)
    )
    prefix_hashes = transform(
        prefix_lengths, lambda length: xxhash64(left(first_name, length))
    )
    variants_df = users_df.withColumn(
        "form", explode(array_append(prefix_hashes, xxhash64("nickname")))
    )
    long_name_hash = nullif(xxhash64(first_name), variant_hash)
    is_unambiguous = bool_or(long_name_hash.isNull()) & (
        F.min(long_name_hash) == F.max(long_name_hash)
    )
    return _link_by_key(
        variants_df, SHORT_NAME, ["birth_key", "last", variant_hash], is_unambiguous
    )


def _match_surname_typo(users_df: DataFrame) -> DataFrame:
    """Match on birthdate, first name and fuzzy surname, allowing one character deletion from each surname.

    First names must match exactly, because twins' first names often differ by a single character.
    """
    surname = col("last")
    positions = sequence(lit(1), F.length(surname) + 1)
    hashes = transform(
        positions,
        lambda position: xxhash64(overlay(surname, lit(""), position, lit(1))),
    )
    variants_df = users_df.filter(
        F.length(surname) >= MIN_FUZZY_SURNAME_LENGTH
    ).withColumn("form", explode(hashes))
    spellings_differ = F.min(xxhash64(surname)) != F.max(xxhash64(surname))
    return _link_by_key(
        variants_df, SURNAME_TYPO, ["birth_key", "first", "form"], spellings_differ
    )


def _match_shared_group(users_df: DataFrame, memberships_df: DataFrame) -> DataFrame:
    """Match on name, gender, child flag and a shared group when a birthdate is missing.

    Names with multiple distinct birthdates are skipped because they could link different people. Users with the
    same name and registration date are treated as separate members of one household.
    """
    birth_key = col("birth_key")
    is_candidate = bool_or(birth_key.isNull()) & F.min(birth_key).eqNullSafe(
        F.max(birth_key)
    )
    name_matches_df = _link_by_key(
        users_df, SHARED_GROUP, ["first", "last", "gender", "is_child"], is_candidate
    )
    roster_df = (
        memberships_df.select(
            col("member_user_key").alias("member_key"), "member_grp_key"
        )
        .dropna()
        .distinct()
    )
    with_groups_df = name_matches_df.withColumnRenamed("lowest", "name_id").join(
        roster_df, "member_key"
    )
    candidates_df = with_groups_df.join(
        users_df.select("member_key", "registered"), "member_key"
    )
    has_distinct_dates = count_distinct("registered") == count("registered")
    return _link_by_key(
        candidates_df, SHARED_GROUP, ["name_id", "member_grp_key"], has_distinct_dates
    )


def _link_by_key(
    users_df: DataFrame, rule: str, key_cols: list[Column | str], is_convincing: Column
) -> DataFrame:
    """Link records that share a match key to their lowest `member_key` if the aggregate `is_convincing` is true."""
    keyed_df = users_df.withColumn("key", concat_ws("|", *key_cols))
    has_multiple_members = F.min("member_key") < F.max("member_key")
    min_member_key = when(has_multiple_members & is_convincing, F.min("member_key"))
    matched_df = keyed_df.groupBy("key").agg(min_member_key.alias("lowest")).dropna()
    return skew_join(keyed_df, matched_df, "key", "inner").select(
        "member_key", "lowest", lit(rule).alias("rule")
    )
