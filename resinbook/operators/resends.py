"""Requests that clients sent again, which the change jobs would apply twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resinbook.functions.running import neighbour_runs, slice_of


def resent_requests(api_requests: DataFrame, seconds: float = 10, with_tables: bool = False):
    """Requests received at most ``seconds`` before or after the previous one equal in kind, target and body.

    ``first_seq`` names the request that began the unbroken series and
    ``repeat`` counts the ones sent again after it.  The written log is the
    given one without the requests found.
    """
    # Null and empty bodies differ: a null field leaves no key in the text that is hashed.
    same = F.sha2(F.to_json(F.struct("kind", "target_id", "body")), 256).alias("same")
    sent = api_requests.select("seq", "kind", "target_id", "received_at", same, slice_of("seq"))
    result = neighbour_runs(sent, ["same"], ["seq"], "received_at", seconds).filter("place > 1").select(
        "seq", "kind", "target_id", F.col("begun.seq").alias("first_seq"), (F.col("place") - 1).cast("int").alias("repeat"))
    if not with_tables:
        return result
    return result, {"api_requests": api_requests.join(result.select("seq"), "seq", "left_anti").select(*api_requests.columns)}
