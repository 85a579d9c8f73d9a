"""Default job parameters.

Batch jobs are run for a reference time ``as_of`` rather than the wall clock,
so a rerun over the same tables gives the same result. The defaults below are
the end of the period the stored tables cover and the thresholds the scoring
jobs use; every job takes them as arguments.
"""

# Reference time of batch feature, label and session jobs (UTC).
DEFAULT_AS_OF = "2025-06-01T00:00:00+00:00"
# Days of history a cart-session job looks back from as_of.
RECENT_DAYS = 30
# Whole days without activity after which a user counts as churned.
CHURN_DAYS = 30
# Minutes between the last cart event and the purchase beyond which a session is abandoned.
CART_CUTOFF_MINUTES = 60
# Delay of the live abandonment timer, in seconds.
CART_TIMER_SECONDS = 6
# Alert thresholds.
CHURN_ALERT_THRESHOLD = 0.8
CART_ALERT_THRESHOLD = 0.75
LOW_SCORE_THRESHOLD = 0.08
INACTIVE_THRESHOLD = 0.5
HIGH_RISK_THRESHOLD = 0.7
# Hours after a cart alert within which a purchase counts as its outcome.
OUTCOME_HOURS = 24
# Days after a campaign visit within which a purchase is credited to it.
CAMPAIGN_DAYS = 30
# Past instants at which churn prediction is tested; the last one is predicted.
BACKTEST_CUTOFFS = ("2025-04-01T00:00:00+00:00", "2025-05-01T00:00:00+00:00")
