"""Column names shared by most tables."""

APPLICANT_ID = "sk_id_curr"
CREDIT_ID = "sk_id_bureau"
EVENT_ID = "event_id"
TARGET = "target"
MODEL = "model_name"
SCORE = "score"
