"""feedsmith: Spark jobs for an article feed and a grade-sheet cleanup.

Two data jobs, written as DataFrame transforms that run the same way in batch
and in Structured Streaming:

* the **article feed** reads folders of ``articles*.csv`` files line by line,
  sets aside lines that do not fit the record grammar, shortens the article
  body, stamps a retrieval time and publishes one JSON message per record to a
  Kafka topic or a folder sink;
* the **grade-sheet cleanup** reads ``;``-separated sheets, keeps the points
  token of each lab comment, zeroes missing points and writes one CSV file.

Around them sit reports over the corpus and over the topic as a consumer
reads it (decoding, de-duplication, windowed counts, lag and offset checks).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
