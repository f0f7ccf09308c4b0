"""Media gallery: public feed, lookups, reports, engagement counting and item changes.

Engagement events are counted with grouped aggregates, never per event in
order: views and downloads are counts, and a like toggle only flips a
(item, visitor) pair, so the final like state is the parity of the pair's
toggle count.  Every step is a partial-then-final aggregate, so an item that
draws a large share of all events is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resinbook.functions.display import age_label, compact_count, fmt_utc_day, newest_first, utc_date
from resinbook.functions.ids import max_id, with_new_ids
from resinbook.functions.json_cols import decode_list_lenient
from resinbook.functions.running import neighbour_runs, running_totals, slice_of
from resinbook.functions.text import ci, product_slug
from resinbook.operators.changes import apply_patches, body_value
from resinbook.operators.products import bulk_final_state, decide_bulk
from resinbook.operators.quotations import first_claims
from resinbook.sources.requests import field, has_key, of_kind
from resinbook.sources.schemas import GALLERY_ITEMS

GALLERY_BULK_ACTIONS = {"publish": "is_published", "feature": "is_featured"}


def visitor() -> Column:
    """A visitor is the session id, else the IP address."""
    return F.coalesce(F.col("session_id"), F.col("ip"))


def distinct_events(events: DataFrame, kind: str, *columns: str) -> DataFrame:
    """``seq`` and ``columns`` of one kind's events, redelivered copies once.

    Copies are equal in every column, so a hash of the whole row tells them
    from other events that share a ``seq``; only what is counted is shuffled."""
    return (events.filter(F.col("kind") == kind)
            .select("seq", *columns, F.xxhash64(*events.columns).alias("_row")).distinct().drop("_row"))


def view_download_counts(items: DataFrame, events: DataFrame) -> DataFrame:
    """Per item id: counted views (slug match ignoring case) and downloads (id match)."""
    views = (distinct_events(events, "view", "slug").groupBy(ci(F.col("slug")).alias("_ls"))
             .agg(F.count(F.lit(1)).alias("_views")))
    item_views = (items.select("id", ci(F.col("slug")).alias("_ls")).join(views, "_ls")
                  .groupBy("id").agg(F.sum("_views").alias("counted_views")))
    downloads = (distinct_events(events, "download", "gallery_id").groupBy(F.col("gallery_id").alias("id"))
                 .agg(F.count(F.lit(1)).alias("counted_downloads")))
    return (items.select("id").join(item_views, "id", "left").join(downloads, "id", "left")
            .select("id", F.coalesce("counted_views", F.lit(0)).cast("long").alias("counted_views"),
                    F.coalesce("counted_downloads", F.lit(0)).cast("long").alias("counted_downloads")))


def like_pairs(items: DataFrame, events: DataFrame) -> DataFrame:
    """Per (gallery_id, visitor) of items that exist: toggle count and final state."""
    toggles = distinct_events(events, "like_toggle", "gallery_id", "session_id", "ip").filter("gallery_id IS NOT NULL")
    pairs = (toggles.groupBy("gallery_id", visitor().alias("visitor"))
             .agg(F.count(F.lit(1)).alias("toggles"),
                  F.max_by("session_id", "seq").alias("session_id"), F.max_by("ip", "seq").alias("ip")))
    known = items.select(F.col("id").alias("gallery_id"))
    return pairs.join(known, "gallery_id", "left_semi").withColumn("liked", F.col("toggles") % 2 == 1)


def liked_pair_counts(items: DataFrame, events: DataFrame) -> DataFrame:
    return (like_pairs(items, events).filter("liked").groupBy(F.col("gallery_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("liked_pairs")))


def current_likes(items: DataFrame, events: DataFrame) -> DataFrame:
    """The likes that stand after all toggles: gallery_id, session_id and the latest ip."""
    return like_pairs(items, events).filter("liked").select("gallery_id", "session_id", "ip")


def gallery_engagement_daily(items: DataFrame, events: DataFrame) -> DataFrame:
    """Views, viewers, downloads and likes of every item per UTC day of the event.

    A visitor's toggles of an item give and withdraw the like in turn, by
    arrival over the whole table, and each counts on its own day.  Sums over all
    days equal what ``engagement_rollup`` adds.
    """
    day = utc_date(F.col("event_ts")).alias("day")
    views = (distinct_events(events, "view", "slug", "event_ts", "session_id", "ip")
             .groupBy(ci(F.col("slug")).alias("_ls"), day, visitor().alias("visitor")).agg(F.count(F.lit(1)).alias("n"))
             .groupBy("_ls", "day").agg(F.sum("n").alias("views"), F.count("visitor").alias("viewers")))
    downloads = (distinct_events(events, "download", "gallery_id", "event_ts").groupBy(F.col("gallery_id").alias("id"), day)
                 .agg(F.count(F.lit(1)).alias("downloads")))
    toggles = distinct_events(events, "like_toggle", "gallery_id", "event_ts", "session_id", "ip").select(
        F.col("gallery_id").alias("id"), visitor().alias("visitor"), "seq", day, slice_of("seq"))
    turns = running_totals(toggles, ["id", "visitor"], ["slice"], ["seq"], {})
    likes = turns.groupBy("id", "day").agg(F.sum(F.when(F.col("position") % 2 == 1, 1).otherwise(-1)).alias("likes"))
    known = items.select("id", ci(F.col("slug")).alias("_ls"))
    parts = [known.join(views, "_ls").select("id", "day", "views", "viewers"),
             *(known.select("id").join(part, "id") for part in (downloads, likes))]
    measures = ("views", "viewers", "downloads", "likes")
    whole = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return whole.groupBy("id", "day").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures])


def gallery_visits(items: DataFrame, events: DataFrame, minutes: float = 30) -> DataFrame:
    """Each visitor's events grouped into visits: neighbours by time are at most ``minutes`` apart.

    Late events count where they happened and may join two visits.  Items are
    those that the events match, views by slug and others by id; the visit
    landed on the one matched first.
    """
    kinds = ("view", "download", "like_toggle")

    def named(prefix: str, c: Column) -> Column:  # slugs and ids in one column
        return F.concat(F.lit(prefix), c.cast("string")).alias("touched")

    slug = named("slug ", ci(F.col("slug")))
    touched = F.when(F.col("kind") == "view", slug).otherwise(named("id ", F.col("gallery_id")))
    # Copies of an event share its visitor and hour, so one shuffle serves both telling them apart and finding the visits.
    seen = (events.filter(F.col("kind").isin(*kinds))
            .select("seq", "kind", "event_ts", visitor().alias("visitor"), touched.alias("touched"),
                    F.floor(F.unix_seconds("event_ts") / 3600).alias("slice"), F.xxhash64(*events.columns).alias("copy"))
            .repartition("visitor", "slice").distinct())
    visit = ["visitor", "started_at"]
    # One row per hour of a visit and thing touched, so that a much-seen item is combined before it meets the items.
    parts = (neighbour_runs(seen, ["visitor"], ["event_ts", "seq", "copy"], "event_ts", minutes * 60)
             .groupBy("visitor", "slice", F.col("begun.event_ts").alias("started_at"), "touched")
             .agg(F.max("event_ts").alias("ended_at"), F.min(F.struct("event_ts", "seq")).alias("_first"),
                  *[F.count(F.when(F.col("kind") == kind, 1)).alias(f"{kind}s") for kind in kinds]))
    # A slug can name several items: events count with the first of them only.
    known = (items.select("id", slug).unionByName(items.select("id", named("id ", F.col("id"))))
             .filter("touched IS NOT NULL").distinct()
             .withColumn("_nth", F.row_number().over(Window.partitionBy("touched").orderBy("id"))))
    counted = F.coalesce(F.col("_nth"), F.lit(1)) == 1
    per_item = (parts.join(known, "touched", "left").groupBy(*visit, "id")
                .agg(F.max("ended_at").alias("ended_at"), F.min(F.when(F.col("_nth").isNotNull(), F.col("_first"))).alias("_first"),
                     *[F.sum(F.when(counted, F.col(f"{kind}s")).otherwise(0)).alias(f"{kind}s") for kind in kinds]))
    return per_item.groupBy(*visit).agg(
        F.max("ended_at").alias("ended_at"), *[F.sum(f"{kind}s").alias(f"{kind}s") for kind in kinds],
        F.count("_first").alias("items"), F.min(F.when(F.col("_first").isNotNull(), F.struct("_first", "id")))["id"].alias("landing_id"))


def engagement_rollup(items: DataFrame, events: DataFrame, with_tables: bool = False):
    """Views, downloads and like toggles folded into each item's counters."""
    counts = view_download_counts(items, events)
    liked = liked_pair_counts(items, events)
    out = items.join(counts, "id").join(liked, "id", "left").withColumn(
        "liked_pairs", F.coalesce("liked_pairs", F.lit(0)).cast("long"))
    result = out.select(
        "id", (F.col("views") + F.col("counted_views")).alias("views"),
        (F.col("downloads") + F.col("counted_downloads")).alias("downloads"), "liked_pairs",
        (F.col("likes_count") + F.col("liked_pairs")).alias("likes_count"))
    if not with_tables:
        return result
    new_items = items.drop("views", "downloads", "likes_count").join(result.drop("liked_pairs"), "id") \
        .select(*items.columns)
    return result, {"gallery_items": new_items, "gallery_likes": current_likes(items, events)}


def gallery_published(items: DataFrame, as_of=None) -> DataFrame:
    """The public feed: decoded tags, compact counts and age labels."""
    return (items.filter("is_published").select(
        "id", "slug", decode_list_lenient(F.col("tags")).alias("tags"),
        compact_count(F.col("views")).alias("views_display"),
        compact_count(F.col("likes_count")).alias("likes_display"),
        age_label(F.col("created_at"), as_of).alias("date"),
        fmt_utc_day(F.col("created_at")).alias("date_added"),
        "is_featured", "sort_order", "created_at")
        .orderBy(F.col("is_featured").desc(), F.col("sort_order").asc(), F.col("created_at").desc(), F.col("id").asc())
        .drop("is_featured", "sort_order", "created_at"))


def gallery_featured(items: DataFrame, as_of=None, k: int = 6) -> DataFrame:
    """The first ``k`` published featured items by position and recency, labelled as the feed."""
    return (items.filter(F.col("is_published") & F.col("is_featured"))
            .orderBy(F.col("sort_order").asc(), F.col("created_at").desc(), F.col("id").asc()).limit(k)
            .select("id", "sort_order", compact_count(F.col("views")).alias("views_display"),
                    compact_count(F.col("likes_count")).alias("likes_display"),
                    age_label(F.col("created_at"), as_of).alias("date")))


def gallery_detail(items: DataFrame, events: DataFrame, keys: DataFrame) -> DataFrame:
    """Published items by slug after their views have been counted."""
    counted = view_download_counts(items, events).select("id", "counted_views")
    pub = (items.filter("is_published").join(counted, "id")
           .withColumn("views", F.col("views") + F.col("counted_views")))
    best = (pub.groupBy(ci(F.col("slug")).alias("_k"))
            .agg(F.min_by(F.struct("id", "views", "likes_count", "tags"), F.col("id")).alias("g")))
    k = keys.select("key").distinct()
    return k.join(best, ci(k.key) == best._k).select(
        "key", F.col("g.id").alias("id"), F.col("g.views").alias("views"),
        compact_count(F.col("g.views")).alias("views_display"), F.col("g.likes_count").alias("likes_count"),
        decode_list_lenient(F.col("g.tags")).alias("tags"))


def _count_where(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def gallery_categories(items: DataFrame) -> DataFrame:
    """Published items per category with video and image counts, plus an 'All' row."""
    pub = items.filter("is_published")
    kind = ci(F.col("type"))
    measures = [F.count(F.lit(1)).alias("count"), _count_where(kind == "video").alias("video_count"),
                _count_where(kind == "image").alias("image_count")]
    per = (pub.groupBy(ci(F.col("category")).alias("_c"))
           .agg(F.min("category").alias("category"), *measures).drop("_c").withColumn("_all", F.lit(0)))
    total = pub.agg(*measures).select(F.lit("All").alias("category"), "count", "video_count", "image_count",
                                      F.lit(1).alias("_all"))
    return (total.unionByName(per)
            .orderBy(F.col("_all").desc(), F.col("count").desc(), F.col("category").asc()).drop("_all"))


def gallery_stats(items: DataFrame) -> DataFrame:
    """Overall engagement measures over published items."""
    kind = ci(F.col("type"))
    return items.filter("is_published").agg(
        F.count(F.lit(1)).alias("total_items"),
        _count_where(kind == "video").alias("total_videos"), _count_where(kind == "image").alias("total_images"),
        F.sum("views").cast("long").alias("total_views"), F.sum("likes_count").cast("long").alias("total_likes"),
        F.sum("downloads").cast("long").alias("total_downloads"),
        F.avg("views").cast("double").alias("average_views"),
        F.when(F.count(F.lit(1)) > 0, F.count_distinct(ci(F.col("category")))).alias("total_categories"))


def gallery_recent(items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest published items."""
    return (items.filter("is_published").orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(k)
            .select("id", "title", "slug", "type", "created_at"))


def gallery_dashboard(items: DataFrame, k: int = 5) -> DataFrame:
    """The gallery dashboard in one row: engagement measures and the newest published items."""
    recent = gallery_recent(items, k).agg(
        F.array_sort(F.collect_list(F.struct("created_at", "id", "title", "slug", "type")), newest_first))
    return gallery_stats(items).select("*", recent.scalar().alias("recent"))


def gallery_by_project(items: DataFrame, project_keys: DataFrame) -> DataFrame:
    """Each requested project's published items in display order."""
    k = project_keys.select(F.col("key").alias("project_id")).distinct()
    hits = items.filter("is_published").join(k, "project_id")
    w = Window.partitionBy("project_id").orderBy(F.col("sort_order").asc(), F.col("created_at").desc(),
                                                 F.col("id").asc())
    return hits.select("project_id", "id", F.row_number().over(w).cast("int").alias("position"))


def gallery_admin_list(items: DataFrame, projects: DataFrame, events: DataFrame) -> DataFrame:
    """All items, newest first, with project titles and actual like counts."""
    liked = liked_pair_counts(items, events).withColumnRenamed("liked_pairs", "actual_likes")
    titles = projects.select(F.col("id").alias("project_id"), F.col("title").alias("project_title"))
    out = items.join(titles, "project_id", "left").join(liked, "id", "left") \
        .withColumn("actual_likes", F.coalesce("actual_likes", F.lit(0)).cast("long"))
    return (out.select(
        "id", "project_title", "actual_likes",
        F.when(F.col("actual_likes") != 0, F.col("actual_likes")).otherwise(F.col("likes_count")).alias("likes_count"),
        decode_list_lenient(F.col("tags")).alias("tags"), "created_at")
        .orderBy(F.col("created_at").desc(), F.col("id").asc()).drop("created_at"))


def gallery_like_status(items: DataFrame, events: DataFrame, probes: DataFrame) -> DataFrame:
    """Whether each probed (gallery_id, visitor) pair likes the item after all toggles."""
    state = like_pairs(items, events).select("gallery_id", "visitor", "liked")
    return (probes.select("gallery_id", "visitor").distinct().join(state, ["gallery_id", "visitor"], "left")
            .select("gallery_id", "visitor", F.coalesce("liked", F.lit(False)).alias("liked")))


def like_probes(items: DataFrame, events: DataFrame) -> DataFrame:
    """Every (gallery_id, visitor) pair seen in like or download events of existing items."""
    ev = events.filter(F.col("kind").isin("like_toggle", "download") & F.col("gallery_id").isNotNull())
    known = items.select(F.col("id").alias("gallery_id"))
    return ev.select("gallery_id", visitor().alias("visitor")).distinct().join(known, "gallery_id", "left_semi")


# Item changes -------------------------------------------------------------------

def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def decide_gallery_creates(items: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Creation requests with their slug and the reason that refuses them, if any."""
    req = of_kind(api_requests, "gallery_create")
    taken = items.select(ci(F.col("slug")).alias("_ls")).distinct().withColumn("_taken", F.lit(True))
    r = (req.withColumn("slug", product_slug(field("title"))).withColumn("_ls", ci(F.col("slug")))
         .join(taken, "_ls", "left"))
    pre = (F.when(F.col("malformed"), F.lit("malformed_body"))
           .when(~_nonempty(field("title")), F.lit("missing_title"))
           .when(F.col("_taken").isNotNull(), F.lit("slug_taken")))
    r = r.withColumn("_pre", pre).withColumn("_cand", F.col("_pre").isNull())
    firsts = r.filter("_cand").groupBy("_ls").agg(F.min("seq").alias("_first_seq"))
    r = r.join(firsts, "_ls", "left").withColumn("_first", F.when(F.col("_cand"), F.col("seq") == F.col("_first_seq")))
    r = r.withColumn("reason", F.coalesce(F.col("_pre"), F.when(~F.col("_first"), F.lit("slug_taken")))) \
        .withColumn("accepted", F.col("reason").isNull())
    return r


def gallery_create(items: DataFrame, api_requests: DataFrame, with_tables: bool = False):
    """New items; the slug always comes from the title and a taken slug is refused."""
    r = decide_gallery_creates(items, api_requests)
    acc = with_new_ids(r.filter("accepted"), ["seq"], max_id(items))
    cols = {f.name: body_value(f.name, GALLERY_ITEMS) for f in GALLERY_ITEMS.fields}
    cols.update({
        "id": F.col("id"), "slug": F.col("slug"),
        "is_featured": F.coalesce(body_value("is_featured", GALLERY_ITEMS), F.lit(False)),
        "is_published": F.coalesce(body_value("is_published", GALLERY_ITEMS), F.lit(False)),
        "sort_order": F.coalesce(body_value("sort_order", GALLERY_ITEMS), F.lit(0)),
        "views": F.lit(0), "likes_count": F.lit(0), "downloads": F.lit(0),
        "created_at": F.col("received_at"), "updated_at": F.col("received_at"),
    })
    new = acc.select("seq", *[cols[f.name].cast(f.dataType).alias(f.name) for f in GALLERY_ITEMS.fields])
    result = r.select("seq", "accepted", "reason").join(
        new.select("seq", "id", "slug", "sort_order", "is_published"), "seq", "left")
    if not with_tables:
        return result
    return result, {"gallery_items": items.unionByName(new.drop("seq")),
                    "rejects": result.filter(~F.col("accepted")).select("seq", "reason")}


PATCHABLE = [f.name for f in GALLERY_ITEMS.fields if f.name not in ("id", "created_at", "updated_at")]


def decide_gallery_patches(items: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Gallery patches with their decision: malformed bodies and unknown items are refused."""
    req = of_kind(api_requests, "gallery_patch")
    known = items.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    r = req.join(known, "target_id", "left")
    reason = (F.when(F.col("malformed"), F.lit("malformed_body"))
              .when(F.col("_known").isNull(), F.lit("unknown_item")))
    return r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def gallery_update(items: DataFrame, api_requests: DataFrame, with_tables: bool = False):
    """Patches any column; a new title rebuilds the slug, with no uniqueness check."""
    decided = decide_gallery_patches(items, api_requests)
    slug = (product_slug(field("title")), has_key("title"))
    table = apply_patches(items, decided.filter("accepted"), GALLERY_ITEMS, PATCHABLE, {"slug": slug})
    result = table.select("id", "title", "slug", "type", "tags", "sort_order")
    if not with_tables:
        return result
    return result, {"gallery_items": table, "rejects": decided.filter(~F.col("accepted")).select("seq", "reason")}


def gallery_bulk_update(items: DataFrame, api_requests: DataFrame, with_tables: bool = False):
    """Bulk publish, feature and delete actions; one row per item after all of them."""
    decided = decide_bulk(api_requests, "gallery_bulk", "itemIds", tuple(GALLERY_BULK_ACTIONS) + ("delete",))
    state = bulk_final_state(items, decided, "itemIds", GALLERY_BULK_ACTIONS)
    result = state.select("id", "is_published", "is_featured", "deleted")
    if not with_tables:
        return result
    return result, {"gallery_items": state.filter(~F.col("deleted")).select(*items.columns),
                    "rejects": decided.filter(~F.col("accepted")).select("seq", "reason")}


def gallery_delete(items: DataFrame, api_requests: DataFrame, likes: DataFrame | None = None,
                   with_tables: bool = False):
    """Deletes items named by delete requests, with their likes."""
    req = api_requests.filter(F.col("kind") == "gallery_delete")
    r = first_claims(req, "id", "unknown_item", items)
    result = r.select("seq", F.col("target_id").alias("item_id"), "accepted", "reason")
    if not with_tables:
        return result
    gone = result.filter("accepted").select(F.col("item_id").alias("id"))
    tables = {"gallery_items": items.join(gone, "id", "left_anti")}
    if likes is not None:
        tables["gallery_likes"] = likes.join(gone.withColumnRenamed("id", "gallery_id"), "gallery_id", "left_anti")
    return result, tables
