"""Credit-risk features, models and governance reports as Spark jobs."""

from riskframe.session import build_session
from riskframe.settings import DEFAULTS, Settings, load_settings

__all__ = ["DEFAULTS", "Settings", "build_session", "load_settings"]
