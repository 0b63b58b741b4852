"""Reading and writing tables, the tick topic, landed snapshots and the webhook."""
