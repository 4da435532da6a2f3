"""Thresholds that map numeric values to letter grades, tiers, bands and risk levels."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from marklake.functions.conditions import first_match


@dataclass(frozen=True)
class Scale:
    """Labels with inclusive lower bounds in descending order, plus a fallback label."""

    floors: Mapping[str, float]
    lowest: str

    @property
    def labels(self) -> tuple[str, ...]:
        """All labels, highest first."""
        return (*self.floors, self.lowest)

    def label(self, value: Column) -> Column:
        """Map ``value`` to its label; null maps to the lowest label."""
        cases = [
            (value >= threshold, label) for label, threshold in self.floors.items()
        ]
        return first_match(cases, self.lowest)


# Letter grade thresholds for the two grading schemes. They differ at D.
TEN_POINT_LETTERS = Scale({"A": 8.5, "B": 7.0, "C": 5.5, "D": 4.0}, "F")
HUNDRED_POINT_LETTERS = Scale({"A": 85, "B": 70, "C": 55, "D": 50}, "F")

# Performance tier and grade points for each letter, shared by both schemes.
TIERS = {
    "A": "Excellent",
    "B": "Good",
    "C": "Average",
    "D": "Below Average",
    "F": "Fail",
}
GRADE_POINTS = {"A": 4.0, "B": 3.0, "C": 2.0, "D": 1.0, "F": 0.0}

# Labels for the attendance rate.
ATTENDANCE_CATEGORIES = Scale(
    {"Full": 0.9, "Regular": 0.75, "Irregular": 0.5}, "Absent Risk"
)
ATTENDANCE_BINS = Scale({"90-100%": 0.9, "75-89%": 0.75, "50-74%": 0.5}, "<50%")

# Labels for a group's failure rate, as a percentage.
DIFFICULTY = Scale({"High Risk": 30, "Medium Risk": 15}, "Low Risk")

# Histogram bins for hundred-point totals.
SCORE_BANDS = Scale(
    {
        "90-100": 90,
        "80-89": 80,
        "70-79": 70,
        "60-69": 60,
        "50-59": 50,
        "40-49": 40,
        "30-39": 30,
    },
    "0-29",
)

# Maximum age for each cohort band, and the fallback band.
AGE_BANDS = {"≤19": 19, "20-21": 21, "22-23": 23}
OLDEST_AGE_BAND = "24+"

# A student is failing or at risk below these values.
PASS_TOTAL = 50
HIGH_RISK_TOTAL = 40
LOW_ATTENDANCE = 0.5
AT_RISK_GRADE_10 = 5.5


def performance_tier(letter: Column) -> Column:
    """Map a letter grade to its performance tier."""
    return first_match((letter == grade, tier) for grade, tier in TIERS.items())


def grade_point(letter: Column) -> Column:
    """Map a letter grade to its value on the four-point scale."""
    return first_match(
        (letter == grade, points) for grade, points in GRADE_POINTS.items()
    )


def age_band(age: Column) -> Column:
    """Map an age to its cohort band; null maps to the oldest band."""
    cases = [(age <= max_age, band) for band, max_age in AGE_BANDS.items()]
    return first_match(cases, OLDEST_AGE_BAND)


def is_at_risk(total: Column, attendance: Column, out_of: int = 100) -> Column:
    """Check for a failing total or low attendance; ``out_of`` is the maximum score."""
    return (total < PASS_TOTAL * out_of / 100) | (attendance < LOW_ATTENDANCE)


def risk_level(total: Column, attendance: Column, out_of: int = 100) -> Column:
    """Return ``HIGH`` below the high-risk total, ``MEDIUM`` if otherwise at risk, else ``OK``."""
    return (
        when(total < HIGH_RISK_TOTAL * out_of / 100, "HIGH")
        .when(is_at_risk(total, attendance, out_of), "MEDIUM")
        .otherwise("OK")
    )
