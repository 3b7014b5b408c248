"""Reference codes and labels, spelled exactly as in the source system and dashboards."""

from typing import NamedTuple

# Values of raw_groups.grp_type_key.
CELL_GROUP_TYPE = 137505
TRAINING_TYPE = 147987
INITIATIVE_TYPE = 221572


class Congregation(NamedTuple):
    key: int
    code: str
    name: str
    service_hints: tuple[str, ...]

    @property
    def label(self) -> str:
        return f"{self.code} - {self.name}"


# Congregations and the substrings that identify them in service names.
LANGUAGE_CONGREGATIONS = (
    Congregation(1, "EN", "English", ("english", " EN ")),
    Congregation(2, "BM", "Bahasa", ("bahasa", " BM ")),
    Congregation(3, "CN", "Chinese", ("chinese", " CN ")),
    Congregation(4, "MM", "Myanmar", ("myanmar", " MM ")),
    Congregation(5, "NP", "Nepali", ("nepali", " NP ")),
    Congregation(6, "TM", "Tamil", ("tamil", " TM ")),
    Congregation(7, "FP", "Filipino", ("filipino", " FP ")),
)
YOUTH_CONGREGATION = Congregation(8, "NXG", "Next Generation", ("nextgen", "NXG"))
CONGREGATIONS = (*LANGUAGE_CONGREGATIONS, YOUTH_CONGREGATION)

# Group statuses with a non-default label. The misspelling ARCHIEVED matches the source data.
ARCHIVED_GROUP = "Archived"
GROUP_STATUS_LABELS = {"ARCHIEVED": ARCHIVED_GROUP, "NEW": "New"}
DEFAULT_GROUP_STATUS = "Active"

# User status, membership classes, and baptism field values treated as blank.
ACTIVE = "active"
CHURCH_MEMBER = "Church Member"
CELL_MEMBER = "Cell Member"
VISITOR = "Visitor"
MEMBERSHIP_CLASSES = (CHURCH_MEMBER, CELL_MEMBER, VISITOR)
BLANK_BAPTISM_ENTRIES = ("", " ")

# Offices that a person can hold.
PASTOR = "Pastor"
ZONE_LEADER = "Zone Leader"
STAFF_OFFICES = (
    "Pastor",
    "Zone Pastor",
    "Elder",
    "Zone Leader | Pastor",
    "Zone Leader | Elder",
    "Pastor | Elder",
)
CELL_LEADER_OFFICES = ("Cell Group Leader", "Assistant Cell Group Leader")

# Roles and flags in meeting attendance records.
LEADER_ROLE = "leader"
VISITOR_ROLE = "visitor"
MARKED_ABSENT = "0"
MARKED_PRESENT = "1"

# Check-in types.
REGULAR = "Regular"
GUEST = "Guest"
VOLUNTEER = "Volunteer"

# Status of a completed discipleship course.
COMPLETED = "Completed"

# Keywords that identify a programme in a group name, group tag or decision form.
LEADERSHIP_TRACKS = ("Level", "EQ")
LEADERSHIP_LEVELS = (1, 2, 3)
SPECIALIZED_PROGRAMMES = ("D&D", "Church Education", "Faith Formation")
MISSION_COURSES = ("MCPP1", "MCPP2")
MISSION_WORDS = ("mission",)
YOUTH_AND_CAMPUS_WORDS = ("NXG", "CC")

# Serving tiers as (exclusive upper bound on monthly shifts, label). The last tier is unbounded.
SERVING_TIERS = (
    (1, "Low (0/month) - capacity available"),
    (4, "Moderate (1-3/month) - consistent"),
    (None, "High (4+/month) - burnout risk"),
)

# Age bands as (exclusive upper bound, label). The existing dashboards have no band for ages 51 to 65.
DASHBOARD_AGE_BANDS = (
    (13, "12 and below"),
    (18, "13 - 17"),
    (24, "18 - 23"),
    (36, "24 - 35"),
    (51, "36 - 50"),
    (None, "66 and above"),
)
COMPLETE_AGE_BANDS = (
    *DASHBOARD_AGE_BANDS[:-1],
    (66, "51 - 65"),
    DASHBOARD_AGE_BANDS[-1],
)
