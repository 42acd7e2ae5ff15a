"""Structured Streaming jobs.

Most jobs run as micro-batches through ``foreachBatch``.  Each batch writes
its outputs into folders named by the batch id, in overwrite mode, so a batch
replayed after a failure replaces its own output: together with the
checkpointed source offsets every input row is written exactly once.
Running totals live in Spark's state store without a time limit, and each batch
writes those that changed, so a late row still counts toward its window and the
final table equals the batch job over the whole input.

Native stateful operators are used where their semantics are the point:
``dropDuplicates`` for redelivered messages, a watermarked window count that
drops late rows, and ``applyInPandasWithState`` for the live language gate.
"""
