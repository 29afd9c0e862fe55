"""Table operators (``DataFrame -> DataFrame``) for batch tables and micro-batches."""
