"""Default dates and experiment groups for jobs on the feed dataset."""

from datetime import date, datetime

from liftlab.periods import Period, StudyPeriods

# A/A test: two groups that received the same treatment for a week.
SPLIT_WEEK = Period("2023-12-22", "2023-12-28")
TESTED_GROUPS = (2, 3)

# Campaign periods. The pre-campaign week includes the campaign's first day so that the two lines connect in a chart.
CAMPAIGN_START = date(2024, 1, 12)
CAMPAIGN_WEEK = Period.starting(CAMPAIGN_START, 7)
PRE_CAMPAIGN_WEEK = Period.ending(CAMPAIGN_START, 8)
CAMPAIGN_WINDOW = Period(PRE_CAMPAIGN_WEEK.first, CAMPAIGN_WEEK.last)
CAMPAIGN_STUDY = StudyPeriods(
    Period("2023-12-29", "2024-01-11"), Period(CAMPAIGN_START, "2024-02-01")
)
REPORT_PERIOD = CAMPAIGN_STUDY.span

# Fridays with no launches, used for placebo tests.
PLACEBO_START_DATES = (date(2023, 12, 22), date(2023, 12, 29), date(2024, 1, 5))

# The day of the sharp drop in active users.
DROP_DAY = date(2024, 1, 20)

# Initial load time of the daily table, right after the campaign week.
FIRST_STORED_AT = datetime(2024, 1, 19)
