"""Staff account tables.  No job reads or writes a password, hash or token."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resinbook.functions.ids import max_id, with_new_ids
from resinbook.functions.text import ci
from resinbook.sources.requests import field, of_kind, typed

DIRECTORY_COLUMNS = ["id", "username", "name", "email", "role", "is_active", "last_login", "created_at"]
DEFAULT_NAME = "Administrator"


def user_directory(users: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Accounts without credential data, newest first, optionally for given ids."""
    out = users if ids is None else users.join(ids.select("id").distinct(), "id", "left_semi")
    return out.select(*DIRECTORY_COLUMNS).orderBy(F.col("created_at").desc(), F.col("id").asc())


def user_last_login(users: DataFrame, api_requests: DataFrame) -> DataFrame:
    """last_login after login outcomes: the last applicable request decides;
    success stamps its time, anything else clears it."""
    req = of_kind(api_requests, "login").filter(~F.col("malformed"))
    active = users.filter("is_active").select(F.col("id").alias("_uid"), ci(F.col("username")).alias("_lu"))
    applied = req.join(active, ci(field("username")) == F.col("_lu"))
    succeeded = typed(field("succeeded"), "boolean")
    last = applied.groupBy("_uid").agg(
        F.max_by(F.when(F.coalesce(succeeded, F.lit(False)), F.col("received_at")), F.col("seq")).alias("_ts"),
        F.lit(True).alias("_hit"))
    out = users.join(last, users.id == last._uid, "left")
    return out.select("id", F.when(F.col("_hit").isNotNull(), F.col("_ts")).otherwise(F.col("last_login"))
                      .alias("last_login"))


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def decide_user_import(users: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Registration requests with the reason that refuses them, if any."""
    req = of_kind(api_requests, "user_register")
    taken = users.select(ci(F.col("username")).alias("_lu")).distinct().withColumn("_taken", F.lit(True))
    r = req.withColumn("_lu", ci(field("username"))).join(taken, "_lu", "left")
    pre = (F.when(F.col("malformed"), F.lit("malformed_body"))
           .when(~_nonempty(field("username")), F.lit("missing_username"))
           .when(F.col("_taken").isNotNull(), F.lit("username_taken")))
    r = r.withColumn("_pre", pre).withColumn("_cand", F.col("_pre").isNull())
    firsts = r.filter("_cand").groupBy("_lu").agg(F.min("seq").alias("_first_seq"))
    r = r.join(firsts, "_lu", "left").withColumn("_first", F.when(F.col("_cand"), F.col("seq") == F.col("_first_seq")))
    r = r.withColumn("reason", F.coalesce(F.col("_pre"), F.when(~F.col("_first"), F.lit("username_taken")))) \
        .withColumn("accepted", F.col("reason").isNull())
    return r


def user_import(users: DataFrame, api_requests: DataFrame, with_tables: bool = False):
    """Accounts from registration requests, refusing missing or taken usernames."""
    r = decide_user_import(users, api_requests)
    acc = with_new_ids(r.filter("accepted"), ["seq"], max_id(users)).select(
        "seq", "id", field("username").alias("username"),
        F.when(_nonempty(field("name")), field("name")).otherwise(F.lit(DEFAULT_NAME)).alias("name"),
        field("email").alias("email"), F.lit("admin").alias("role"), F.lit(True).alias("is_active"),
        F.lit(None).cast("timestamp").alias("last_login"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"))
    result = r.select("seq", "accepted", "reason").join(
        acc.select("seq", "id", "username", "name", "role", "is_active"), "seq", "left")
    if not with_tables:
        return result
    return result, {"admin_users": users.unionByName(acc.drop("seq")),
                    "rejects": result.filter(~F.col("accepted")).select("seq", "reason")}


def decide_user_changes(users: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Updates and deletions in arrival order with their decisions.

    The first delete of an existing account by someone else removes it; every
    later request for that account finds it gone.
    """
    req = of_kind(api_requests, "user_update", "user_delete")
    known = users.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    r = req.join(known, "target_id", "left")
    is_delete = F.col("kind") == "user_delete"
    self_delete = is_delete & (F.col("actor_id") == F.col("target_id"))
    removing = is_delete & F.col("_known").isNotNull() & ~F.coalesce(self_delete, F.lit(False))
    first_delete = r.filter(removing).groupBy("target_id").agg(F.min("seq").alias("_del"))
    r = r.join(first_delete, "target_id", "left")
    gone = F.col("_known").isNull() | (F.col("_del").isNotNull() & (F.col("seq") > F.col("_del")))
    reason = (F.when(~is_delete & F.col("malformed"), F.lit("malformed_body"))
              .when(gone, F.lit("unknown_user"))
              .when(F.coalesce(self_delete, F.lit(False)), F.lit("self_delete")))
    return r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def user_apply_changes(users: DataFrame, api_requests: DataFrame, with_tables: bool = False):
    """Account updates and deletions; per request the account's name, role and active flag after it."""
    r = decide_user_changes(users, api_requests)
    stored = users.select(F.col("id").alias("target_id"), F.struct("name", "email", "role", "is_active").alias("_s0"))
    r = r.join(stored, "target_id", "left")
    update = F.struct(field("name").alias("name"), field("email").alias("email"), field("role").alias("role"),
                      typed(field("is_active"), "boolean").alias("is_active"))
    w = Window.partitionBy("target_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_update = F.col("kind") == "user_update"
    state = F.coalesce(F.last(F.when(F.col("accepted") & is_update, update), ignorenulls=True).over(w), F.col("_s0"))
    removed = F.col("_known").isNull() | (F.col("_del").isNotNull() & (F.col("seq") >= F.col("_del")))
    r = r.withColumn("_state", F.when(~removed, state))
    result = r.select("seq", "kind", F.col("target_id").alias("user_id"), "accepted", "reason",
                      F.col("_state.name").alias("name"), F.col("_state.role").alias("role"),
                      F.col("_state.is_active").alias("is_active"))
    if not with_tables:
        return result
    last = (r.filter(F.col("accepted") & is_update).groupBy(F.col("target_id").alias("id"))
            .agg(F.max_by(F.struct(update.alias("u"), F.col("received_at").alias("at")), F.col("seq")).alias("l")))
    deleted = r.filter(F.col("accepted") & ~is_update).select(F.col("target_id").alias("id"))
    new_users = (users.join(deleted, "id", "left_anti").join(last, "id", "left")
                 .withColumns({c: F.when(F.col("l").isNotNull(), F.col(f"l.u.{c}")).otherwise(F.col(c))
                               for c in ("name", "email", "role", "is_active")})
                 .withColumn("updated_at", F.coalesce("l.at", "updated_at")).select(*users.columns))
    return result, {"admin_users": new_users, "rejects": result.filter(~F.col("accepted")).select("seq", "reason")}
