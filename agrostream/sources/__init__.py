"""Readers and writers: topic tables, the stored sales table, the alert collection,
connector commit logs, and lake tables landed from topics."""
