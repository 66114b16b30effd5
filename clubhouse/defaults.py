"""Default clock and parameters shared by the jobs.

The data's reporting clock is pinned rather than read from the machine, so a
job re-run later gives the same answer.
"""

import datetime as dt

AS_OF = dt.date(2026, 8, 13)
NOW = dt.datetime(2026, 8, 13, 20, 0, 0)
ADMIN_EMAIL = "admin@frontdesk.example"

# Status values as the schema allows them.
PLAN_STATUSES = ("Active", "Inactive")
TRAINER_STATUSES = ("Active", "Inactive")
MEMBER_STATUSES = ("Active", "Expiring Soon", "Expired", "Inactive")
SUBSCRIPTION_STATUSES = ("Active", "Expiring Soon", "Expired", "Cancelled")
VISIT_STATUSES = ("Checked In", "Checked Out")
ALERT_TYPES = ("Warning", "Urgent", "Expired")
GENDERS = ("Male", "Female", "Other")
ROLES = ("Admin", "Trainer", "Member")
LIVE_SUBSCRIPTION = ("Active", "Expiring Soon")
