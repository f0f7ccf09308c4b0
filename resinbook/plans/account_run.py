"""The account change run: registrations, updates, deletions and login
outcomes in arrival order.

A login applies to the account its username names only if, at that moment,
the account exists (it may have been registered earlier in the run), has not
been deleted, and is active after every earlier update.  Those conditions are
running values per account, computed with windows over the account's own
requests ordered by ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resinbook.functions.text import ci
from resinbook.operators import accounts
from resinbook.sources.requests import field, of_kind, typed

#: The struct of an account update, for typed nulls in the event union.
UPDATE_TYPE = "struct<name:string,email:string,role:string,is_active:boolean>"


def account_change_run(tables: dict[str, DataFrame], api_requests: DataFrame) -> tuple[DataFrame, dict]:
    """All account requests in arrival order; returns one decision per request
    and the new accounts table."""
    users = tables["admin_users"]
    registered, reg_tables = accounts.user_import(users, api_requests, with_tables=True)
    created = registered.filter("accepted").select("id", F.col("seq").alias("created_seq"))
    universe = (reg_tables["admin_users"].join(created, "id", "left")
                .withColumn("created_seq", F.coalesce("created_seq", F.lit(0).cast("long"))))

    # Updates and deletions: the target must exist when the request arrives.
    changes = of_kind(api_requests, "user_update", "user_delete")
    target = universe.select(F.col("id").alias("target_id"), "created_seq",
                             F.struct("name", "email", "role", "is_active").alias("_s0"))
    r = changes.join(target, "target_id", "left")
    exists = F.col("created_seq").isNotNull() & (F.col("created_seq") < F.col("seq"))
    is_delete = F.col("kind") == "user_delete"
    self_delete = is_delete & F.coalesce(F.col("actor_id") == F.col("target_id"), F.lit(False))
    removing = is_delete & exists & ~self_delete
    first_delete = r.filter(removing).groupBy("target_id").agg(F.min("seq").alias("_del"))
    r = r.join(first_delete, "target_id", "left")
    gone = ~exists | (F.col("_del").isNotNull() & (F.col("seq") > F.col("_del")))
    reason = (F.when(~is_delete & F.col("malformed"), F.lit("malformed_body"))
              .when(gone, F.lit("unknown_user"))
              .when(self_delete, F.lit("self_delete")))
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    update = F.struct(field("name").alias("name"), field("email").alias("email"), field("role").alias("role"),
                      typed(field("is_active"), "boolean").alias("is_active"))

    # Logins by username, resolved to the account that holds it when they arrive.
    logins = of_kind(api_requests, "login")
    names = universe.select(F.col("id").alias("_uid"), ci(F.col("username")).alias("_lu"),
                            F.col("created_seq").alias("_cseq"))
    lg = logins.join(names, (ci(field("username")) == F.col("_lu")) & (F.col("_cseq") < F.col("seq")), "left")
    lg = lg.select("seq", "kind", "received_at", "malformed", F.col("_uid").alias("target_id"),
                   typed(field("succeeded"), "boolean").alias("succeeded"))

    events = (r.select("seq", "target_id", F.lit("change").alias("_e"), "accepted", "kind",
                       F.when(F.col("accepted") & ~is_delete, update).alias("_u"),
                       (F.col("accepted") & is_delete).alias("_d"),
                       F.lit(None).cast("boolean").alias("succeeded"),
                       F.lit(None).cast("timestamp").alias("received_at"), F.lit(False).alias("malformed"))
              .unionByName(lg.filter(F.col("target_id").isNotNull()).select(
                  "seq", "target_id", F.lit("login").alias("_e"), F.lit(None).cast("boolean").alias("accepted"),
                  "kind", F.lit(None).cast(UPDATE_TYPE).alias("_u"), F.lit(False).alias("_d"), "succeeded",
                  "received_at", "malformed")))
    opening_active = universe.select(F.col("id").alias("target_id"), F.col("is_active").alias("_a0"))
    w = Window.partitionBy("target_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_update_so_far = F.last(F.col("_u"), ignorenulls=True).over(w)
    events = (events.join(opening_active, "target_id", "left")
              .withColumn("_lu", last_update_so_far)
              .withColumn("_active", F.when(F.col("_lu").isNotNull(), F.col("_lu.is_active")).otherwise(F.col("_a0")))
              .withColumn("_deleted", F.max(F.col("_d").cast("int")).over(w) == 1))
    applied = events.filter((F.col("_e") == "login") & ~F.col("malformed") & F.coalesce("_active", F.lit(False))
                            & ~F.col("_deleted"))
    last_login = applied.groupBy(F.col("target_id").alias("id")).agg(
        F.max_by(F.when(F.coalesce("succeeded", F.lit(False)), F.col("received_at")), F.col("seq")).alias("_ll"),
        F.lit(True).alias("_hit"))

    login_state = events.filter(F.col("_e") == "login").select("seq", "_deleted", "_active")
    login_decisions = lg.join(login_state, "seq", "left").select(
        "seq", "kind",
        F.when(F.col("malformed"), F.lit("malformed_body"))
        .when(F.col("target_id").isNull() | F.coalesce("_deleted", F.lit(False)), F.lit("unknown_user"))
        .when(~F.coalesce("_active", F.lit(False)), F.lit("inactive_user")).alias("reason"))
    login_decisions = login_decisions.withColumn("accepted", F.col("reason").isNull())
    decisions = (registered.select("seq", F.lit("user_register").alias("kind"), "accepted", "reason")
                .unionByName(r.select("seq", "kind", "accepted", "reason")).unionByName(login_decisions))

    last_update = (r.filter(F.col("accepted") & ~is_delete).groupBy(F.col("target_id").alias("id"))
                   .agg(F.max_by(F.struct(update.alias("u"), F.col("received_at").alias("at")), F.col("seq"))
                        .alias("l")))
    deleted = r.filter(F.col("accepted") & is_delete).select(F.col("target_id").alias("id"))
    final = (universe.drop("created_seq").join(deleted, "id", "left_anti").join(last_update, "id", "left")
             .join(last_login, "id", "left")
             .withColumns({c: F.when(F.col("l").isNotNull(), F.col(f"l.u.{c}")).otherwise(F.col(c))
                           for c in ("name", "email", "role", "is_active")})
             .withColumn("updated_at", F.coalesce("l.at", "updated_at"))
             .withColumn("last_login", F.when(F.col("_hit").isNotNull(), F.col("_ll")).otherwise(F.col("last_login")))
             .select(*users.columns))
    return decisions, {"admin_users": final}

