"""Product metrics, experiment validation and campaign impact analysis on Apache Spark."""

from liftlab.periods import Period, StudyPeriods

__all__ = ["Period", "StudyPeriods"]
__version__ = "0.3.0"
