"""postline: clean and count streams of short JSON posts with Spark.

The library reads records of a message log (Kafka, or record files landed in
a folder), decodes each payload as a JSON post, sets bad records aside with a
reason, optionally keeps one language, normalizes the text and counts words
per interval and over sliding time windows.  Every transform is a
``DataFrame -> DataFrame`` function built from Spark's native column
expressions, so the same code runs on a static table and inside a
Structured Streaming job.

Subpackages:

* ``postline.sources``   - the record envelope: schema, decoding, readers.
* ``postline.functions`` - column expressions (JSON fields, text, time).
* ``postline.operators`` - table/stream transforms built from them.
* ``postline.streaming`` - checkpointed streaming jobs and sinks.
* ``postline.plans``     - ready-made jobs over a folder of tables.

Run a job from the command line with ``python -m postline <job> <tables> <output>``.
"""

__all__ = ["sources", "functions", "operators", "streaming", "plans"]
