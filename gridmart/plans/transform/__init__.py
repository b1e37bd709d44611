"""Transform staged records into clean tables and the star schema.

There are two sets of rules. The scheduled load keeps the first ingested row per key, even if its
measures are null. The analysis pipeline drops rows without valid measures but keeps every revision.
"""
