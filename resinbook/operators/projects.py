"""Project portfolio: public lists, lookups, reports, changes and the column migration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resinbook.functions.ids import max_id, with_new_ids
from resinbook.functions.json_cols import decode_list
from resinbook.functions.text import ci, project_slug
from resinbook.operators.changes import apply_patches, body_value
from resinbook.operators.quotations import first_claims
from resinbook.sources.requests import field, of_kind
from resinbook.sources.schemas import PROJECT_MIGRATION_COLUMNS, PROJECTS

# Display defaults for a published project whose lists or duration are empty.
DEFAULT_SPECS = ["High quality", "Professional grade"]
DEFAULT_MATERIALS = ["Epoxy", "Polyurethane"]
DEFAULT_DURATION = "2-3 weeks"
# Text of an empty JSON list, the stored default of list columns.
EMPTY_LIST_TEXT = "[]"
LIST_COLUMNS = ("specs", "materials_used", "results", "testimonials", "awards",
                "sustainability_features", "tags", "team_members")


def _or_default(decoded: Column, default: list[str]) -> Column:
    return F.when(decoded.isNull() | (F.size(decoded) == 0),
                  F.array(*[F.lit(v) for v in default])).otherwise(decoded)


def project_published(projects: DataFrame) -> DataFrame:
    """Published projects with decoded specs and materials and display defaults."""
    duration = F.when(F.col("duration").isNull() | (F.col("duration") == ""), F.lit(DEFAULT_DURATION)) \
        .otherwise(F.col("duration"))
    return (projects.filter("is_published").select(
        "id", "title", "slug", "category", "completion_date", duration.alias("duration"), "project_value",
        "is_featured", _or_default(decode_list(F.col("specs")), DEFAULT_SPECS).alias("specs"),
        _or_default(decode_list(F.col("materials_used")), DEFAULT_MATERIALS).alias("materials_used"),
        "created_at")
        .orderBy(F.col("is_featured").desc_nulls_last(), F.col("completion_date").desc_nulls_last(),
                 F.col("created_at").desc_nulls_last(), F.col("id").asc())
        .drop("created_at"))


def project_featured(projects: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` most recently completed published featured projects."""
    return (projects.filter(F.col("is_published") & F.col("is_featured"))
            .orderBy(F.col("completion_date").desc_nulls_last(), F.col("id").asc()).limit(k)
            .select("id", "title", "slug", "completion_date"))


def project_admin_list(projects: DataFrame) -> DataFrame:
    """Eight administrative columns of every project, newest first."""
    return (projects.select("id", "title", "slug", "category", "client_name", "is_published", "is_featured",
                            "created_at")
            .orderBy(F.col("created_at").desc(), F.col("id").asc()))


def project_detail(projects: DataFrame, keys: DataFrame) -> DataFrame:
    """Published projects by slug (ignoring case; repeated slugs resolve to the lowest id)."""
    best = (projects.filter("is_published").groupBy(ci(F.col("slug")).alias("_k"))
            .agg(F.min_by(F.struct("id", "title", "specs", "materials_used"), F.col("id")).alias("p")))
    k = keys.select("key").distinct()
    return k.join(best, ci(k.key) == best._k).select(
        "key", F.col("p.id").alias("id"), F.col("p.title").alias("title"),
        decode_list(F.col("p.specs")).alias("specs"), decode_list(F.col("p.materials_used")).alias("materials_used"))


def project_by_category(projects: DataFrame, categories: DataFrame) -> DataFrame:
    """Published projects of each requested category, latest completion first."""
    k = categories.select("key").distinct()
    hits = k.join(projects.filter("is_published"), ci(F.col("key")) == ci(F.col("category")))
    w = Window.partitionBy("key").orderBy(F.col("completion_date").desc_nulls_last(), F.col("id").asc())
    return hits.select("key", "id", "completion_date", F.row_number().over(w).cast("int").alias("position"))


def _count_where(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def project_stats(projects: DataFrame) -> DataFrame:
    """Portfolio-wide counts, distinct categories and real value aggregates."""
    return projects.agg(
        F.count(F.lit(1)).alias("total_projects"),
        _count_where(F.col("is_published")).alias("published_projects"),
        _count_where(F.col("is_featured")).alias("featured_projects"),
        F.count_distinct(ci(F.col("category"))).alias("total_categories"),
        F.avg("project_value").cast("double").alias("average_value"),
        F.max("project_value").alias("max_value"))


def project_category_counts(projects: DataFrame) -> DataFrame:
    """Published projects per category (ignoring case), largest first."""
    return (projects.filter("is_published").groupBy(ci(F.col("category")).alias("_c"))
            .agg(F.min("category").alias("category"), F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("category").asc()).select("category", "count"))


def project_dashboard(projects: DataFrame) -> DataFrame:
    """The portfolio dashboard in one row: overall measures and per-category counts."""
    by_count = (lambda a, b: F.when(a["count"] > b["count"], -1).when(a["count"] < b["count"], 1).otherwise(0))
    cats = project_category_counts(projects).agg(
        F.array_sort(F.collect_list(F.struct("category", "count")), by_count))
    return project_stats(projects).select("*", cats.scalar().alias("categories"))


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def decide_project_creates(api_requests: DataFrame) -> DataFrame:
    """Creation requests with the reason that refuses them, if any."""
    req = of_kind(api_requests, "project_create")
    reason = (F.when(F.col("malformed"), F.lit("malformed_body"))
              .when(~_nonempty(field("title")) & ~_nonempty(field("slug")), F.lit("missing_title")))
    r = req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return r


def project_create(projects: DataFrame, api_requests: DataFrame, with_tables: bool = False):
    """New projects; slug from the body or the title, lists default to '[]', flags to false."""
    r = decide_project_creates(api_requests)
    acc = with_new_ids(r.filter("accepted"), ["seq"], max_id(projects))
    slug = F.when(_nonempty(field("slug")), field("slug")).otherwise(project_slug(field("title")))
    cols = {}
    for f in PROJECTS.fields:
        cols[f.name] = body_value(f.name, PROJECTS)
    for name in LIST_COLUMNS:
        cols[name] = F.coalesce(field(name), F.lit(EMPTY_LIST_TEXT))
    cols.update({
        "id": F.col("id"), "slug": slug,
        "is_published": F.coalesce(body_value("is_published", PROJECTS), F.lit(False)),
        "is_featured": F.coalesce(body_value("is_featured", PROJECTS), F.lit(False)),
        "created_at": F.col("received_at"), "updated_at": F.col("received_at"),
    })
    new = acc.select("seq", *[cols[f.name].cast(f.dataType).alias(f.name) for f in PROJECTS.fields])
    result = r.select("seq", "accepted", "reason").join(
        new.select("seq", "id", "slug", "specs", "is_published", "is_featured"), "seq", "left")
    if not with_tables:
        return result
    return result, {"projects": projects.unionByName(new.drop("seq")),
                    "rejects": result.filter(~F.col("accepted")).select("seq", "reason")}


PATCHABLE = [f.name for f in PROJECTS.fields if f.name not in ("id", "slug", "created_at", "updated_at")]


def decide_project_patches(projects: DataFrame, api_requests: DataFrame) -> DataFrame:
    req = of_kind(api_requests, "project_patch")
    known = projects.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    r = req.join(known, "target_id", "left")
    reason = (F.when(F.col("malformed"), F.lit("malformed_body"))
              .when(F.col("_known").isNull(), F.lit("unknown_project")))
    return r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def project_update(projects: DataFrame, api_requests: DataFrame, with_tables: bool = False):
    """Patches any column (lists stored as compact JSON text); the slug never changes."""
    decided = decide_project_patches(projects, api_requests)
    table = apply_patches(projects, decided.filter("accepted"), PROJECTS, PATCHABLE)
    result = table.select("id", "title", "slug", "category", "specs", "is_published")
    if not with_tables:
        return result
    return result, {"projects": table, "rejects": decided.filter(~F.col("accepted")).select("seq", "reason")}


def project_delete(projects: DataFrame, api_requests: DataFrame, with_tables: bool = False,
                   images: DataFrame | None = None):
    """Deletes projects named by delete requests; gallery items keep their project_id."""
    req = api_requests.filter(F.col("kind") == "project_delete")
    r = first_claims(req, "id", "unknown_project", projects)
    result = r.select("seq", F.col("target_id").alias("project_id"), "accepted", "reason")
    if not with_tables:
        return result
    gone = result.filter("accepted").select(F.col("project_id").alias("id"))
    tables = {"projects": projects.join(gone, "id", "left_anti")}
    if images is not None:
        tables["project_gallery_images"] = images.join(gone.withColumnRenamed("id", "project_id"), "project_id", "left_anti") \
            .select(*images.columns)
    return result, tables


def schema_evolve(df: DataFrame, target=PROJECTS, cast: bool = True) -> DataFrame:
    """Adds the columns of ``target`` that ``df`` lacks, as nulls, and returns
    the target layout; existing values are kept, and their types too unless
    ``cast``.  Columns that ``target`` does not have come last without
    ``cast``, and go with it.  Idempotent."""
    have = set(df.columns)
    columns = [F.col(f.name).cast(f.dataType) if cast and f.name in have else F.col(f.name) if f.name in have
               else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields]
    extra = [] if cast else [c for c in df.columns if c not in target.fieldNames()]
    return df.select(*[c.alias(f.name) for c, f in zip(columns, target.fields)], *extra)


def projects_migration(projects: DataFrame) -> DataFrame:
    """Brings projects to the migrated layout and backfills the migration's defaults.

    A null short description takes the first 300 characters of the
    description (or 'Project description'); a null featured flag becomes
    false; null specs, materials, results and tags become '[]'.  Running it on
    its own output changes nothing.
    """
    missing = [c for c in PROJECT_MIGRATION_COLUMNS if c not in projects.columns]
    out = schema_evolve(projects) if missing or projects.columns != PROJECTS.fieldNames() else projects
    return out.withColumns({
        "short_description": F.coalesce(F.col("short_description"),
                                        F.when(F.col("description").isNotNull(), F.substring("description", 1, 300)),
                                        F.lit("Project description")),
        "is_featured": F.coalesce(F.col("is_featured"), F.lit(False)),
        **{c: F.coalesce(F.col(c), F.lit(EMPTY_LIST_TEXT)) for c in ("specs", "materials_used", "results", "tags")},
    })

