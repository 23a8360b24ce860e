"""Defaults shared by the jobs. Every value is also a parameter of the operator that uses it."""

# Column names of the readings table.
KEY = "channel_id"
ORDER = ("ts", "entry_id")
SENSORS = ("temperature", "humidity", "gas_value")
PROFILE_SENSORS = ("temperature", "humidity", "gas_value", "motion")

# Firmware rules: the fan runs above 50 % humidity or 90 gas; alerts fire above 60 % humidity
# or 90 gas; motion raises an intruder alert.
FAN_HUMIDITY = 50.0
ALERT_HUMIDITY = 60.0
GAS_ALARM = 90.0

# Alert statuses, in priority order, with their notification class and alarm pattern.
SPOILAGE = "SPOILAGE ALERT!"
HIGH_HUMIDITY = "HIGH HUMIDITY ALERT!"
INTRUDER = "INTRUDER DETECTED!"
SAFE = "SAFE"
NOTICE = {SPOILAGE: "CRITICAL", HIGH_HUMIDITY: "CLIMATE", INTRUDER: "SECURITY"}
ALARM = {SPOILAGE: "solid", HIGH_HUMIDITY: "pulse_300ms", INTRUDER: "pulse_150ms", SAFE: "off"}

# The device sends at most one alert per 60 s and one upload per 20 s.
ALERT_COOLDOWN_S = 60
UPLOAD_INTERVAL_S = 20

# Mold growth zone: 20..40 degrees C at 65 % humidity or more.
MOLD_TEMP_MIN = 20.0
MOLD_TEMP_MAX = 40.0
MOLD_HUMIDITY = 65.0

# Physical ranges used before policy work.
RANGES = {"humidity": (0.0, 100.0), "temperature": (0.0, 60.0), "gas_value": (0.0, 1023.0)}

# Forecasting.
BIN = "20 minutes"
BIN_MINUTES = 20
HORIZON_STEPS = 144          # 48 h of 20-minute steps
HISTORY_BINS = 216           # 3 days shown before a forecast
ARIMA_ORDER = (5, 1, 2)
INTERPOLATE_LIMIT = 5
LOOKBACK = 72
TRAIN_SHARE = 0.8

# Anomaly detection.
CONTAMINATION = 0.05
TREES = 200
MAX_SAMPLES = 256
WINDOW_CAP = 30
WINDOW_FLOOR = 3
SEED = 42

# Fan policy.
HUMIDITY_TARGET = 45.0
THRESHOLD_TEMPERATURES = (20, 25, 30, 35)
