"""widelog: Spark jobs for application event logs kept in a salted wide-column layout.

Rows are keyed ``<salt>|<yyMMddHHmmss>|<suffix>`` where the salt is two lower-case hex
digits; each row holds sparse cells named ``family:qualifier``.  The package scans key
ranges of such tables, decodes cells into log records, counts distinct users, and runs the
same work continuously over landed log records with Structured Streaming.

Subpackages:

* ``functions`` – column expressions (key parsing, cell decoding, time parsing, text rendering)
* ``sources``   – readers with explicit schemas, the stored range-scannable table layout
* ``operators`` – DataFrame -> DataFrame transformations (scans, decoding, reports, checks)
* ``sinks``     – run-stamped text output and console output
* ``plans``     – end-to-end batch jobs over a folder of tables
* ``streaming`` – Structured Streaming jobs
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
