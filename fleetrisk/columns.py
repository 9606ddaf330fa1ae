"""Names shared by the operators: log columns, derived columns and code lists."""

from __future__ import annotations

# Raw sensor columns of the telemetry log, in the order they are reported.
SENSOR_COLUMNS = ("volt", "rotate", "pressure", "vibration")

# Daily mean column produced for each raw sensor.
DAILY_MEAN = {
    "volt": "mean_daily_voltage",
    "rotate": "mean_daily_rotation",
    "pressure": "mean_daily_pressure",
    "vibration": "mean_daily_vibration",
}
DAILY_MEAN_COLUMNS = tuple(DAILY_MEAN[s] for s in SENSOR_COLUMNS)

# Short sensor names used in the component/sensor pairing.
SENSOR_NAMES = {
    "mean_daily_voltage": "voltage",
    "mean_daily_rotation": "rotation",
    "mean_daily_pressure": "pressure",
    "mean_daily_vibration": "vibration",
}

# Error codes, replaceable components and the sensor watched for each component.
ERROR_CODES = ("error1", "error2", "error3", "error4", "error5")
COMPONENTS = ("comp1", "comp2", "comp3", "comp4")
COMPONENT_SENSOR = {
    "comp1": "mean_daily_voltage",
    "comp2": "mean_daily_rotation",
    "comp3": "mean_daily_pressure",
    "comp4": "mean_daily_vibration",
}

FAILURE_FLAGS = tuple(f"{c}_failure" for c in COMPONENTS)
TIMELINE_FLAGS = ERROR_CODES + COMPONENTS + FAILURE_FLAGS

# Defaults of the anomaly features and of the train/test split.
WINDOW_DAYS = 21
Z_THRESHOLD = 2.3
SPLIT_DATE = "2015-06-30"
LAG_ROWS = 2
PENALIZER = 0.01


def rolling_avg(col: str, window: int = WINDOW_DAYS) -> str:
    return f"rolling_avg_{window}d_{col}"


def rolling_std(col: str, window: int = WINDOW_DAYS) -> str:
    return f"rolling_std_{window}d_{col}"


def zscore(col: str, window: int = WINDOW_DAYS) -> str:
    return f"zscore_{window}d_{col}"


def anomaly_flag(col: str, window: int = WINDOW_DAYS) -> str:
    return f"anomaly_flag_{window}d_{col}"


ANOMALY_FLAG_COLUMNS = tuple(anomaly_flag(c) for c in DAILY_MEAN_COLUMNS)
ZSCORE_COLUMNS = tuple(zscore(c) for c in DAILY_MEAN_COLUMNS)
COMPONENT_FLAG = {c: anomaly_flag(s) for c, s in COMPONENT_SENSOR.items()}
