"""Structured Streaming drains of the crawl-result topic.

The topic is read with ``readStream`` (a Kafka source in production, a folder of
message files here); each micro-batch is written idempotently by batch id from
``foreachBatch``, and the checkpoint makes a stop-and-restart neither lose nor
double rows.  ``Trigger.AvailableNow`` drains what is there and stops, which
replaces the end-marker handshake of a hand-written consumer.
"""
