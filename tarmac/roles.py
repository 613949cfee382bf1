"""Column roles of the airline on-time record layout.

The lists below fix which raw columns feed the models and in which order.
They are parameters of the operators, so any table with a numeric label can
use the same code with its own roles.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 29 text columns of an on-time CSV export, in file order.
ONTIME_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay", "NASDelay",
    "SecurityDelay", "LateAircraftDelay",
]

# Columns not known at departure time; using them would leak the answer.
LEAKAGE_COLUMNS = [
    "ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
    "LateAircraftDelay",
]

# Columns judged sparse or uninformative for the delay models.
EXCLUDED_COLUMNS = ["Cancelled", "CancellationCode", "TailNum", "TaxiOut", "Year", "Month"]

# Raw numeric features read as integers, in feature-vector order; TimeAsEpoch
# is derived from the date parts and takes the eighth numeric slot.
RAW_NUMERIC_COLUMNS = [
    "DepTime", "CRSDepTime", "CRSArrTime", "FlightNum", "CRSElapsedTime",
    "DepDelay", "Distance",
]
NUMERIC_FEATURES = RAW_NUMERIC_COLUMNS + ["TimeAsEpoch"]

# Categorical features in feature-vector order; Season is derived from Month.
CATEGORICAL_FEATURES = ["Origin", "Dest", "UniqueCarrier", "DayofMonth", "Season", "DayOfWeek"]

LABEL = "ArrDelay"

# Text columns of the record layout that hold codes or names, not numbers.
TEXT_COLUMNS = ["UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode"]


@dataclass(frozen=True)
class FeatureRoles:
    """Which columns are numeric features, categorical features and the label."""

    numeric: tuple[str, ...] = tuple(NUMERIC_FEATURES)
    categorical: tuple[str, ...] = tuple(CATEGORICAL_FEATURES)
    label: str = LABEL
    key: str = "row_id"
    extra: dict = field(default_factory=dict, compare=False)


FLIGHT_ROLES = FeatureRoles()
