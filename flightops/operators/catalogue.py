"""Stable advice codes and their wording.

Rules emit codes, not sentences, so results can be compared, counted and translated;
``advice_catalogue`` turns codes into text for display.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def codes(prefix: str, n: int) -> list[str]:
    """``prefix_01`` .. ``prefix_n``."""
    return [f"{prefix}_{i:02d}" for i in range(1, n + 1)]


# Passenger tips per delay cause, ten each.
CAUSE_TIPS = {cause: codes(cause, 10) for cause in ("carrier", "weather", "security")}

# Operations advice blocks in the order they are concatenated, with their sizes.
OPERATIONS_BLOCKS = [("delayed", 7), ("early", 6), ("risk", 7), ("weather", 7), ("crew", 7), ("fuel", 7)]
ON_TIME_CODE = "on_time_01"

_WORDING = {
    "carrier": ["Check the airline app for gate and crew updates", "Ask the airline about rebooking options",
                "Keep a later connection in reserve", "Allow extra time between connecting flights",
                "Keep essentials in carry-on luggage", "Sign up for flight status alerts",
                "Know the airline's delay compensation rules", "Prefer the first departure of the day",
                "Consider a carrier with a better on-time record", "Keep boarding documents ready for a gate change"],
    "weather": ["Watch the forecast at both airports", "Leave earlier for the airport in bad weather",
                "Expect de-icing time in winter", "Choose a routing away from storm-prone hubs",
                "Keep a hotel option near a connecting hub", "Book morning flights before storms build",
                "Carry clothing for the weather at arrival", "Check whether the airline waives change fees",
                "Keep devices charged during ground holds", "Plan ground transport that tolerates late arrival"],
    "security": ["Arrive early for screening", "Use a trusted traveller programme if eligible",
                 "Pack liquids to the screening rules", "Keep electronics easy to remove",
                 "Check the checkpoint wait times before leaving", "Avoid peak screening hours",
                 "Wear shoes and belts that come off quickly", "Keep identification at hand",
                 "Use the least busy terminal checkpoint", "Check prohibited items before packing"],
    "delayed": ["Hold the gate for connecting passengers", "Notify passengers of the revised time",
                "Re-plan crew duty for the later slot", "Re-sequence the ground handling plan",
                "Review onward connections at risk", "Prepare meal and care vouchers",
                "Update the arrival slot with air traffic control"],
    "early": ["Confirm a gate is free for the early arrival", "Bring ground staff forward",
              "Tell waiting parties of the early arrival", "Check baggage handling capacity",
              "Confirm fuel and catering readiness", "Offer earlier connections to passengers"],
    "risk": ["Keep a standby aircraft ready", "Put a reserve crew on call", "Build slack into the next rotation",
             "Pre-arrange rebooking for tight connections", "Brief the operations centre",
             "Monitor the flight closely in the hour before departure", "Warn passengers of possible disruption"],
    "crew": ["Check crew duty time limits", "Call a reserve crew", "Arrange crew rest before the next duty",
             "Swap crew from a later rotation", "Re-plan the crew pairing",
             "Inform the crew scheduling desk", "Log the duty extension for review"],
    "fuel": ["Check fuel uplift against the revised plan", "Request the refuelling truck early",
             "Review the alternate airport fuel plan", "Confirm the fuel figure with the captain",
             "Plan for extra holding fuel", "Check fuel prices at the turnaround airport",
             "Log the fuel deviation for review"],
}
_OPERATIONS_WEATHER = ["Prepare de-icing for departure", "Protect baggage and cargo from the weather",
                       "Plan for slower taxi and turnaround", "Check the weather at the alternate airport",
                       "Warn passengers of weather holds", "Secure ground equipment",
                       "Coordinate with air traffic flow control"]


def advice_catalogue(spark: SparkSession) -> DataFrame:
    """(audience, code, text) for every code; passenger tips and operations advice share prefixes."""
    rows = []
    for cause, tips in CAUSE_TIPS.items():
        rows += [("passenger", c, t) for c, t in zip(tips, _WORDING[cause])]
    for block, n in OPERATIONS_BLOCKS:
        words = _OPERATIONS_WEATHER if block == "weather" else _WORDING[block]
        rows += [("operations", c, t) for c, t in zip(codes(block, n), words)]
    rows.append(("operations", ON_TIME_CODE, "No action needed: the flight is expected on time"))
    return spark.createDataFrame(rows, "audience string, code string, text string")
