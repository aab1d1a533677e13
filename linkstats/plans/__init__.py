"""Named queries and restartable batch jobs composed from the operators."""
