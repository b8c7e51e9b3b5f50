"""Key-value hash output (for example a Redis hash), written from the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def write_hash(df: DataFrame, hash_name: str, field_col: str, value_col: str,
               client_factory: Callable[[], object], batch_size: int = 500) -> None:
    """Set ``hash_name[field] = value`` for every row, one client per task.

    ``client_factory`` builds a client with an ``hset(name, mapping=...)``
    method (the shape of a Redis client).  Writes are idempotent per field,
    so a retried task only rewrites the same values.  Give the function one
    row per field (for example the latest value per key) so the stored
    value does not depend on write order.
    """
    def run(rows):
        client = client_factory()
        try:
            batch = {}
            for row in rows:
                batch[row[field_col]] = row[value_col]
                if len(batch) >= batch_size:
                    client.hset(hash_name, mapping=batch)
                    batch = {}
            if batch:
                client.hset(hash_name, mapping=batch)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.select(field_col, value_col).foreachPartition(run)


def redis_client_factory(host: str, port: int = 6379, db: int = 0, **options) -> Callable[[], object]:
    """A factory for Redis clients, for ``write_hash``; needs the ``redis`` package on executors."""
    def make():
        import redis
        return redis.Redis(host=host, port=port, db=db, **options)
    return make
