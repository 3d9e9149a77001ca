"""Default business rules, used unless a job overrides them."""

# A sale strictly above this amount, in R$, is high-value.
HIGH_VALUE_THRESHOLD = 500.0
# An alert expires this long after its last write.
ALERT_TTL_SECONDS = 86_400
# Refresh interval of the revenue report.
REFRESH_SECONDS = 120
# Number of partitions in the sales topic.
TOPIC_PARTITIONS = 3
# Consumer groups under which the topic's two consumers commit their offsets.
HISTORY_CONSUMER = "historico"
ALERTS_CONSUMER = "alertas"
# Report label for sales without a category.
UNKNOWN_CATEGORY = "Desconhecida"
# Seed for every job that uses random values.
SEED = 42

# Batch jobs default to fixed timestamps so that reruns are reproducible: the time of the store
# dump, the period close, and the end of the training data.
DUMP_TIME = "2025-03-03T00:00:00Z"
CLOSING_TIME = "2025-04-07T00:00:00Z"
TRAINING_CUTOFF = "2025-03-31T00:00:00Z"
