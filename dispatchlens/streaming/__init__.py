"""Structured Streaming jobs that incrementally update tables from out-of-order data.

Device clocks can be years off and rows can be days late, so an event-time watermark would either
drop valid rows or never advance. No job uses one. State that grows with the number of devices is
kept in Spark's state store; state that grows over time is kept in the job's own tables. Tables of
log rows or per-order and per-device results are partitioned by date, and a batch reads only the
affected partitions and each affected device's adjacent dates. The per-device date indexes, the
hourly totals per provider and the list of uploaded archives are read in full.
"""
