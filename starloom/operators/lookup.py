"""Which dimensions a lookup may broadcast without checking their size."""

# Bounded by the calendar. The others grow with the feed: adaptive execution
# broadcasts them only when their measured size allows it.
BOUNDED_DIMENSIONS = {"date_dim"}
