"""Daily weather features for marketing: temperature category, rain flag and weather score."""

from __future__ import annotations

from dataclasses import dataclass

from skylift.functions.sql import literal

# Exclusive upper bounds on mean temperature (Celsius). Anything warmer is HOTTEST_CATEGORY.
CATEGORY_BOUNDS = {"Cold": 15, "Mild": 25, "Warm": 32}
HOTTEST_CATEGORY = "Hot"

# A day is rainy if its precipitation exceeds this threshold.
RAINY_ABOVE_MM = 2

MAX_SCORE = 10


def temperature_category(temp_c: str) -> str:
    """Classify a temperature as Cold, Mild, Warm or Hot; null if the temperature is null."""
    bands = [
        f"WHEN {temp_c} < {bound} THEN '{name}'"
        for name, bound in CATEGORY_BOUNDS.items()
    ]
    return f"CASE {' '.join(bands)} WHEN {temp_c} IS NOT NULL THEN '{HOTTEST_CATEGORY}' END"


def is_rainy(rain_mm: str) -> str:
    return f"({rain_mm} > {RAINY_ABOVE_MM})"


@dataclass(frozen=True)
class ScoreRule:
    """Scores a day's suitability for shopping trips: 10 minus temperature, rain and wind penalties.

    The defaults reproduce the stored scores. The result type follows the inputs: doubles produce a
    double and decimals produce an exact decimal.
    """

    ideal_from_c: float = 23
    ideal_to_c: float = 23
    points_per_degree: float = 0.5
    points_per_mm: float = 1
    most_rain_points: float = 5
    calm_up_to_kmh: float = 20
    points_per_kmh: float = 0.05

    def __post_init__(self) -> None:
        if self.ideal_from_c > self.ideal_to_c:
            raise ValueError("The ideal temperature range ends before it starts")

    def temperature_penalty(self, temp_c: str) -> str:
        below_ideal = f"{literal(self.ideal_from_c)} - {temp_c}"
        above_ideal = f"{temp_c} - {literal(self.ideal_to_c)}"
        deviation = f"greatest({below_ideal}, {above_ideal}, 0)"
        return f"least({deviation} * {literal(self.points_per_degree)}, {MAX_SCORE})"

    def rain_penalty(self, rain_mm: str) -> str:
        points = f"coalesce({rain_mm}, 0) * {literal(self.points_per_mm)}"
        return f"least({points}, {literal(self.most_rain_points)})"

    def wind_penalty(self, wind_kmh: str) -> str:
        excess = f"(coalesce({wind_kmh}, 0) - {literal(self.calm_up_to_kmh)})"
        return f"greatest({excess} * {literal(self.points_per_kmh)}, 0)"

    def score(self, temp_c: str, rain_mm: str, wind_kmh: str) -> str:
        """Return the unrounded score. Temperature must be non-null; rain and wind default to 0."""
        points = (
            f"{MAX_SCORE} - {self.temperature_penalty(temp_c)}"
            f" - {self.rain_penalty(rain_mm)} - {self.wind_penalty(wind_kmh)}"
        )
        return f"least(greatest({points}, 0), {MAX_SCORE})"


DEFAULT_SCORE_RULE = ScoreRule()
