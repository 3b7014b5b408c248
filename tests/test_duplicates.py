"""All people in these tests are synthetic, and their names are misspelt on purpose."""

import random

from flockhouse.insights import duplicates, queries
from tests.support import group, make_membership, make_person, values


def make_registration(user_id, first_name, last_name, birthdate, **overrides):
    return make_person(
        user_id,
        first_name=first_name,
        last_name=last_name,
        birthdate=birthdate,
        **overrides,
    )


def test_matches_name_variants_but_not_twins_or_namesakes(make_star):
    duplicate_users = [
        make_registration(1, "Zoé", "Lim", "1990-01-01"),
        make_registration(2, "zoe\N{COMBINING ACUTE ACCENT} ", "LIM", "1990-01-01"),
        make_registration(3, "Lim", "Zoe", "1990-01-01"),
        *(
            make_registration(4, "Jonathan", "Tan", "1980-01-01"),
            make_registration(5, "Jon", "Tan", "1980-01-01"),
        ),
        *(
            make_registration(6, "Robert", "Ng", "1970-01-01", nickname="Bob"),
            make_registration(7, "Bob", "Ng", "1970-01-01"),
        ),
        *(
            make_registration(8, "Ann", "Fernandez", "1960-01-01"),
            make_registration(9, "Ann", "Fernandes", "1960-01-01"),
        ),
        *(
            make_registration(10, "Ravi", "Nair", "1950-01-01"),
            make_registration(11, "Ravi", "Nair", None),
        ),
    ]
    distinct_users = [
        *(
            make_registration(20, "Maria", "Santos", "2010-01-01"),
            make_registration(21, "Mario", "Santos", "2010-01-01"),
        ),
        *(
            make_registration(22, "Christian", "Ho", "2011-01-01"),
            make_registration(23, "Christina", "Ho", "2011-01-01"),
        ),
        make_registration(24, "Chris", "Ho", "2011-01-01"),
        *(
            make_registration(25, "Zoé", "Lim", "1991-01-01"),
            make_registration(26, "Ravi", "Nair", None),
        ),
        *(
            make_registration(27, "Sam", "Oh", "1900-01-01"),
            make_registration(28, "Sam", "Oh", "1900-01-01"),
        ),
        *(
            make_registration(29, "-", "-", "2000-01-01"),
            make_registration(30, "", "", "2000-01-01"),
        ),
        *(
            make_registration(31, "Al", "Yu", "1940-01-01"),
            make_registration(32, "Al", "Yu", "1965-01-01"),
        ),
        make_registration(33, "Al", "Yu", "unknown"),
    ]
    star = make_star(
        users=duplicate_users + distinct_users,
        group_membership=[
            make_membership(user_id, 1) for user_id in (10, 11, 31, 32, 33)
        ],
    )

    matches_df = duplicates.match_duplicate_people(star)

    assert values(
        matches_df, "member_key", "person_key", "registrations", "evidence"
    ) == [
        *((user_id, 1, 3, duplicates.SAME_NAME) for user_id in (1, 2, 3)),
        *((user_id, 4, 2, duplicates.SHORT_NAME) for user_id in (4, 5)),
        *((user_id, 6, 2, duplicates.SHORT_NAME) for user_id in (6, 7)),
        *((user_id, 8, 2, duplicates.SURNAME_TYPO) for user_id in (8, 9)),
        *((user_id, 10, 2, duplicates.SHARED_GROUP) for user_id in (10, 11)),
    ]


def test_detects_injected_duplicates_in_sample_data(spark, sample_dir, make_star):
    users_df = spark.read.parquet(f"{sample_dir}/raw_users.parquet")
    known_duplicate_keys = {
        row.member_key
        for row in queries.match_duplicate_people(spark, sample_dir).collect()
    }
    eligible_users = (
        users_df.filter(
            "try_cast(user_birthdate AS date) BETWEEN '1901-01-01' AND '2026-01-01'"
        )
        .toArrow()
        .to_pylist()
    )
    original_users = random.Random(5).sample(
        [
            user
            for user in eligible_users
            if user["user_id"] not in known_duplicate_keys
        ],
        200,
    )
    name_transforms = [
        lambda first, last: (first.upper(), f" {last}"),
        lambda first, last: (last, first),
        lambda first, last: (first[:5], last),
        lambda first, last: (first, last[:3] + last[4:] if len(last) > 6 else last),
    ]
    duplicate_users = [
        make_registration(
            -row["user_id"],
            *transform(row["user_first_name"], row["user_last_name"]),
            row["user_birthdate"],
        )
        for row, transform in zip(original_users, name_transforms * 50, strict=True)
    ]

    matches = duplicates.match_duplicate_people(
        make_star(users=users_df.toArrow().to_pylist() + duplicate_users)
    ).collect()

    new_matches = [
        row
        for row in matches
        if row.member_key > 0 and row.member_key not in known_duplicate_keys
    ]
    assert all(row.person_key == -row.member_key for row in new_matches)
    assert len(new_matches) >= 0.98 * len(duplicate_users)


def test_duplicates_without_birthdate_match_unless_registered_with_household(make_star):
    original_users = [
        make_registration(
            n, f"Name{n}", "Tan", "1980-01-01", created_at="2022-05-01T09:00:00Z"
        )
        for n in range(40)
    ]
    timestamps = ["2022-05-01T09:05:00Z", "2024-02-02T10:00:00Z"]
    duplicate_users = [
        make_registration(
            100 + n, f"NAME{n}", "Tan", None, created_at=timestamps[n % 2]
        )
        for n in range(40)
    ]
    memberships = [
        make_membership(user["user_id"], user["user_id"] % 10)
        for user in original_users + duplicate_users
    ]

    matches_df = duplicates.match_duplicate_people(
        make_star(users=original_users + duplicate_users, group_membership=memberships)
    )

    assert values(matches_df.filter("member_key >= 100"), "person_key") == list(
        range(1, 40, 2)
    )


def test_many_identical_registrations_resolve_to_one_person(make_star):
    star = make_star(
        users=[
            make_registration(user_id, "Test", "User", "2000-01-01")
            for user_id in range(5000)
        ]
    )

    assert (
        values(duplicates.match_duplicate_people(star), "person_key", "registrations")
        == [(0, 5000)] * 5000
    )
