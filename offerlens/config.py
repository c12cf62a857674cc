"""Names, horizons and cut-offs shared by the jobs. Each is a default that callers may override."""

# Event kinds of the log, matched exactly (case and spaces matter).
RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
TRANSACTION = "transaction"
EVENT_KINDS = (RECEIVED, VIEWED, COMPLETED, TRANSACTION)

# Age written for an unknown age in the profile table.
UNKNOWN_AGE = 118

# Last hour that the event log covers.
LOG_END = 714
# Hours after a receipt whose spend is the profit model's target.
FORWARD_HOURS = 240
# Receipt hour that separates training rows from test rows, and the validation cut before it.
TIME_LIMIT = 450
VAL_TIME = 370
# Campaign hours of the profit model's training and test sets.
PROFIT_TRAIN_TIMES = (0, 168)
PROFIT_TEST_TIMES = (408,)

# Seed of every random choice (splits, folds, samples, model fits).
SEED = 2018

# Name of the placeholder offer for "no offer seen".
NO_OFFER = "no_offer"

# Offer columns copied for the offer as sent, and demographic columns of a customer tuple.
OFFER_NUMERIC = ("difficulty", "duration", "reward_t")
SEGMENT_FEATURES = ("age", "gender", "income", "member_epoch_days")

# Smoothing of history ratios: success / (n + HISTORY_EPS).
HISTORY_EPS = 1e-5

MONEY = "decimal(18,2)"
