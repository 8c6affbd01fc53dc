"""Column expressions that run in the JVM and are independent of the session time zone.

Regexes applied to every value are anchored and use greedy character classes inside a possessive
or atomic group: ``(?:[^,]+|...)*+``. Java runs this form as a tight loop, several times faster
than an unanchored search or a possessive class, while still using linear time and constant stack.

Building a large expression takes hundreds of Py4J calls. Columns are immutable and not tied to a
session, so builders called repeatedly by jobs and micro-batches are cached.
"""
