"""Login-event analytics on Spark.

Reads login topics (framed Avro or JSON messages, as dumped from a message
queue), resolves writer schemas from a schema-registry table, keeps monthly
login counts that stay exact however late an event arrives, and serves them
from a keyed table.  Every job is a DataFrame or Structured Streaming plan;
nothing is decoded or counted in the Spark driver.
"""

__version__ = "0.1.0"
