"""Flattening of the search service's nested JSON answers into parcel rows.

An answer holds ``features[]`` (transactions) with ``properties``, each with
``dispositions[]`` (separately priced parts) holding ``parcelles[]``, each
with ``adresses[]`` and land-use areas ``dcnt[]``. One output row is one
parcel of one disposition of one transaction.

Required fields are type-checked strictly (JSON null is a wrong type, nothing
is coerced). Walking a document depth-first, the first invalid record *stops*
its response: earlier rows are kept, nothing later is emitted. Non-object
dispositions and parcels are skipped without stopping.

The walk is set-based: every level is exploded with its 0-based position, each
element gets the name of its first failing check, and the stopping point of a
response is the smallest failing position ``(feature, disposition, parcel)``
(a feature failure sits at ``(f, -1, -1)``, before its own dispositions). Rows
survive when their position sorts before their response's stopping point.

Salvaging does without the stop: what fails a check is removed with all below it,
and everything sound stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions import json as J

RESPONSE_KEY = ("run_id", "zone_id", "tile_path")
# A response is one distinct logged answer of a tile.
ANSWER = (*RESPONSE_KEY, "_answer")
POSITIONS = ("feature_pos", "disposition_pos", "parcel_pos")
ADDRESS_FIELDS = ("btq", "voie", "novoie", "codvoie", "commune", "typvoie", "codepostal")
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check, NULL when all pass."""
    out = None
    for name, failing in checks:
        out = F.when(failing, F.lit(name)) if out is None else out.when(failing, F.lit(name))
    return out


def parse_date(text: Column) -> Column:
    """Year-month-day text with 1-2 digit month and day to a date; NULL if malformed or impossible."""
    return F.when(text.rlike(DATE_SHAPE), F.try_to_date(text, "yyyy-M-d"))


def saved_answers(responses: DataFrame) -> DataFrame:
    """Status-200 rows of the fetch log, identical rows once.

    Each distinct row is one answer, identified by ``_answer``, a SHA-256
    digest of the whole row: a tile answered twice in one run (its zone
    fetched again after a restart) contributes both answers, and the
    duplicate sales they share are removed later by business-key
    deduplication. Grouping by the answer key leaves the rows hash-partitioned
    by it, so the per-answer window of the walk needs no further shuffle.
    """
    ok = responses.where(F.col("status") == 200)
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in ok.columns]
    digest = F.sha2(F.concat_ws("\u0001", *cols), 256)
    return (ok.withColumn("_answer", digest).groupBy(*ANSWER)
            .agg(F.any_value("attempt").alias("attempt"), F.any_value("received_at").alias("received_at"),
                 F.any_value("body").alias("body")))


def parse_answers(answers: DataFrame) -> DataFrame:
    """Parse bodies: ``body_ok`` and the ``features`` array (NULL when the body fails)."""
    ok, root = J.parse_strict(F.col("body"))
    features = J.as_array(root, "$.features")
    return answers.select(*ANSWER, (ok & features.isNotNull()).alias("body_ok"),
                          features.alias("_features"))


def feature_rows(parsed: DataFrame) -> DataFrame:
    """One row per feature element, with strictly typed transaction fields.

    A body that fails gives one row with ``feature_pos`` -1 and ``body_ok``
    false; an empty ``features`` array gives no row. ``f_error`` names the
    feature's first failing check (NULL when it passes).
    """
    exploded = parsed.select(*ANSWER, "body_ok",
                             F.posexplode_outer("_features").alias("feature_pos", "_f"))
    exploded = exploded.where(~F.col("body_ok") | F.col("feature_pos").isNotNull())
    f = F.col("_f")
    is_obj = J.is_object(f)
    has_props = J.is_object(J.get(f, "$.properties"))
    vefa = J.as_boolean(J.get(f, "$.properties.vefa"))
    datemut = J.as_string(J.get(f, "$.properties.datemut"))
    typologie = J.as_string(J.get(f, "$.properties.typologie.libelle"))
    nature = J.as_string(J.get(f, "$.properties.nature_mutation.libelle"))
    dispositions = J.as_array(f, "$.properties.dispositions")
    rows = exploded.select(
        *ANSWER, "body_ok",
        F.coalesce("feature_pos", F.lit(-1)).alias("feature_pos"),
        (F.col("body_ok") & is_obj).alias("is_object"),
        (F.col("body_ok") & has_props).alias("has_properties"),
        vefa.alias("vefa"), datemut.alias("datemut_text"), typologie.alias("typologie"),
        nature.alias("nature"), dispositions.alias("_dispositions"))
    n_disp = F.when(F.col("_dispositions").isNotNull(), F.size("_dispositions"))
    f_error = _first_failure([
        ("properties", ~F.col("has_properties")),
        ("vefa", F.col("vefa").isNull()),
        ("datemut", F.col("datemut_text").isNull()),
        ("typologie.libelle", F.col("typologie").isNull()),
        ("nature_mutation.libelle", F.col("nature").isNull()),
        ("dispositions", F.col("_dispositions").isNull()),
    ])
    return (rows.withColumn("n_dispositions", n_disp)
            .withColumn("f_error", F.when(F.col("body_ok"), f_error)))


def disposition_rows(features: DataFrame) -> DataFrame:
    """One row per disposition element of features whose ``dispositions`` is an array."""
    carried = ["f_error", "vefa", "datemut_text", "typologie", "nature"]
    exploded = features.where(F.col("_dispositions").isNotNull()).select(
        *ANSWER, "feature_pos", *carried,
        F.posexplode("_dispositions").alias("disposition_pos", "_d"))
    d = F.col("_d")
    rows = exploded.select(
        *ANSWER, "feature_pos", "disposition_pos", *carried,
        J.is_object(d).alias("d_is_object"),
        J.as_natural_long(J.get(d, "$.idmutation")).alias("idmutation"),
        J.as_number(J.get(d, "$.valeurfonc")).alias("valeurfonc"),
        J.as_array(d, "$.parcelles").alias("_parcelles"))
    d_error = _first_failure([
        ("parcelles", F.col("_parcelles").isNull()),
        ("valeurfonc", F.col("valeurfonc").isNull()),
        ("idmutation", F.col("idmutation").isNull()),
    ])
    return (rows.withColumn("n_parcels", F.when(F.col("_parcelles").isNotNull(),
                                                F.size("_parcelles")))
            .withColumn("d_error", F.when(F.col("d_is_object"), d_error)))


def parcel_rows(dispositions: DataFrame) -> DataFrame:
    """One row per parcel element of object dispositions with an array ``parcelles``."""
    carried = ["f_error", "d_error", "vefa", "datemut_text", "typologie", "nature",
               "idmutation", "valeurfonc"]
    exploded = dispositions.where(F.col("d_is_object") & F.col("_parcelles").isNotNull()).select(
        *ANSWER, "feature_pos", "disposition_pos", *carried,
        F.posexplode("_parcelles").alias("parcel_pos", "_p"))
    p = F.col("_p")
    adresses = J.as_array(p, "$.adresses")
    first = F.get(adresses, 0)
    address_ok = F.coalesce((F.size(adresses) > 0) & J.is_object(first), F.lit(False))
    rows = exploded.select(
        *ANSWER, *POSITIONS, *carried,
        J.is_object(p).alias("p_is_object"),
        J.as_string(J.get(p, "$.idpar")).alias("idpar"),
        J.as_boolean(J.get(p, "$.parcvendue")).alias("vendu"),
        J.as_array(p, "$.dcnt").alias("_dcnt"),
        address_ok.alias("address_ok"),
        *[F.when(address_ok, J.as_string(J.get(first, f"$.{k}"))).alias(k) for k in ADDRESS_FIELDS])
    p_error = _first_failure([
        ("dcnt", F.col("_dcnt").isNull()),
        ("idpar", F.col("idpar").isNull()),
        ("parcvendue", F.col("vendu").isNull()),
        ("adresses", ~F.col("address_ok")),
    ])
    return (rows.withColumn("has_dcnt", F.col("_dcnt").isNotNull())
            .withColumn("p_error", F.when(F.col("p_is_object"), p_error)))


def _path(f: Column, d: Column | None = None, p: Column | None = None) -> Column:
    parts = [F.lit("f"), f.cast("string")]
    if d is not None:
        parts += [F.lit(".d"), d.cast("string")]
    if p is not None:
        parts += [F.lit(".p"), p.cast("string")]
    return F.concat(*parts)


def _position(f: Column, d: Column, p: Column) -> Column:
    """A walk position; structs compare field by field, in document order."""
    return F.struct(f.alias("f"), d.alias("d"), p.alias("p"))


class Walk:
    """The truncating walk of a set of answers, in one pass.

    Features, dispositions and parcels are exploded with *outer* explodes, so
    an element whose own check fails (or that has no children) still leaves
    one row; children are only expanded below elements that pass, as the
    depth-first walk would. Every row carries its error position, and the
    stop of an answer is the smallest error position over the answer's rows,
    taken with a window over the answer (already clustered by it, so no
    shuffle and no join back).
    """

    def __init__(self, responses: DataFrame):
        self.answers = saved_answers(responses)
        feats = feature_rows(parse_answers(self.answers))
        carried_f = ["body_ok", "f_error", "vefa", "datemut_text", "typologie", "nature"]
        disp = feats.select(
            *ANSWER, "feature_pos", *carried_f,
            F.posexplode_outer(F.when(F.col("body_ok") & F.col("f_error").isNull(),
                                      F.col("_dispositions"))).alias("disposition_pos", "_d"))
        d = F.col("_d")
        disp = disp.select(
            *ANSWER, "feature_pos", "disposition_pos", *carried_f,
            J.is_object(d).alias("d_is_object"),
            J.as_natural_long(J.get(d, "$.idmutation")).alias("idmutation"),
            J.as_number(J.get(d, "$.valeurfonc")).alias("valeurfonc"),
            J.as_array(d, "$.parcelles").alias("_parcelles"))
        d_error = _first_failure([
            ("parcelles", F.col("_parcelles").isNull()),
            ("valeurfonc", F.col("valeurfonc").isNull()),
            ("idmutation", F.col("idmutation").isNull()),
        ])
        disp = disp.withColumn("d_error", F.when(F.col("d_is_object"), d_error))
        carried_d = carried_f + ["d_is_object", "d_error", "idmutation", "valeurfonc"]
        parc = disp.select(
            *ANSWER, "feature_pos", "disposition_pos", *carried_d,
            F.posexplode_outer(F.when(F.col("d_is_object") & F.col("d_error").isNull(),
                                      F.col("_parcelles"))).alias("parcel_pos", "_p"))
        p = F.col("_p")
        adresses = J.as_array(p, "$.adresses")
        first = F.get(adresses, 0)
        address_ok = F.coalesce((F.size(adresses) > 0) & J.is_object(first), F.lit(False))
        parc = parc.select(
            *ANSWER, *POSITIONS, *carried_d,
            J.is_object(p).alias("p_is_object"),
            J.as_string(J.get(p, "$.idpar")).alias("idpar"),
            J.as_boolean(J.get(p, "$.parcvendue")).alias("vendu"),
            J.as_array(p, "$.dcnt").alias("_dcnt"),
            address_ok.alias("address_ok"),
            *[F.when(address_ok, J.as_string(J.get(first, f"$.{k}"))).alias(k)
              for k in ADDRESS_FIELDS])
        p_error = _first_failure([
            ("dcnt", F.col("_dcnt").isNull()),
            ("idpar", F.col("idpar").isNull()),
            ("parcvendue", F.col("vendu").isNull()),
            ("adresses", ~F.col("address_ok")),
        ])
        parc = (parc.withColumn("p_error", F.when(F.col("p_is_object"), p_error))
                .withColumn("_dcnt", class_entries(F.col("_dcnt"))))
        f, dp, pp = F.col("feature_pos"), F.col("disposition_pos"), F.col("parcel_pos")
        neg = F.lit(-1)
        error = (
            F.when(~F.col("body_ok"), F.struct(_position(neg, neg, neg).alias("pos"),
                                               F.lit("body").alias("path"), F.lit("body").alias("field")))
            .when(F.col("f_error").isNotNull(), F.struct(_position(f, neg, neg).alias("pos"),
                                                         _path(f).alias("path"),
                                                         F.col("f_error").alias("field")))
            .when(F.col("d_error").isNotNull(), F.struct(_position(f, dp, neg).alias("pos"),
                                                         _path(f, dp).alias("path"),
                                                         F.col("d_error").alias("field")))
            .when(F.col("p_error").isNotNull(), F.struct(_position(f, dp, pp).alias("pos"),
                                                         _path(f, dp, pp).alias("path"),
                                                         F.col("p_error").alias("field"))))
        per_answer = Window.partitionBy(*ANSWER)
        self.nodes = (parc.withColumn("_err", error)
                      .withColumn("_stop", F.min("_err").over(per_answer)))

    def _before_stop(self, pos: Column) -> Column:
        return F.col("_stop").isNull() | (pos < F.col("_stop.pos"))

    def stops(self) -> DataFrame:
        """The first failing element of each stopped answer: ANSWER, stop, path, field."""
        first = self.nodes.where(F.col("_err").isNotNull() & (F.col("_err") == F.col("_stop")))
        return first.select(*ANSWER, F.col("_stop.pos").alias("stop"),
                            F.col("_stop.path").alias("path"), F.col("_stop.field").alias("field"))

    def emitted_parcels(self) -> DataFrame:
        """Valid parcel rows reached before their answer's stop (before any date check)."""
        pos = _position(*[F.col(c) for c in POSITIONS])
        return self.nodes.where(F.col("parcel_pos").isNotNull() & F.col("p_is_object")
                                & F.col("p_error").isNull() & self._before_stop(pos))

    def skipped_elements(self) -> DataFrame:
        """Non-object dispositions and parcels skipped before their answer's stop."""
        f, dp, pp = F.col("feature_pos"), F.col("disposition_pos"), F.col("parcel_pos")
        disp = dp.isNotNull() & ~F.col("d_is_object") & self._before_stop(_position(f, dp, F.lit(-1)))
        parc = pp.isNotNull() & ~F.col("p_is_object") & self._before_stop(_position(f, dp, pp))
        return self.nodes.where(disp | parc).select(*ANSWER)

    def staged_parcels(self) -> DataFrame:
        """Emitted parcels whose date parses, with the staging columns and ``_dcnt``."""
        return self._dated(self.emitted_parcels())

    def _dated(self, parcels: DataFrame, *more: str) -> DataFrame:
        rows = parcels.withColumn("datemut", parse_date(F.col("datemut_text")))
        return rows.where(F.col("datemut").isNotNull()).select(
            *ANSWER, *POSITIONS, "idpar", "idmutation", "vefa", "typologie", "datemut",
            "nature", *ADDRESS_FIELDS, F.col("valeurfonc").alias("valeur_fonciere"), "vendu", *more, "_dcnt")

    def salvaged_parcels(self) -> DataFrame:
        """All sound parcels whose date parses, ``recovered`` if they come after their answer's stop.

        Nodes below a failing element are never expanded, so every valid parcel row counts.
        """
        sound = self.nodes.where(F.col("parcel_pos").isNotNull() & F.col("p_is_object") & F.col("p_error").isNull())
        stopped = ~self._before_stop(_position(*[F.col(c) for c in POSITIONS]))
        return self._dated(sound.withColumn("recovered", stopped), "recovered")

    def removed_elements(self) -> DataFrame:
        """What salvaging removes: ANSWER, path and field of failing, non-object and undated elements.

        ``field`` is ``object`` for dispositions and parcels that are no objects, and
        ``date`` for features whose date is impossible.
        """
        f, dp, pp = (F.col(c) for c in POSITIONS)

        def removed(path: Column, field: Column) -> Column:
            return F.struct(path.alias("path"), field.alias("field"))

        reason = (F.when(F.col("_err").isNotNull(), removed(F.col("_err.path"), F.col("_err.field")))
                  .when(dp.isNotNull() & ~F.col("d_is_object"), removed(_path(f, dp), F.lit("object")))
                  .when(pp.isNotNull() & ~F.col("p_is_object"), removed(_path(f, dp, pp), F.lit("object"))))
        failing = self.nodes.select(*ANSWER, reason.alias("_r")).where(F.col("_r").isNotNull())
        undated = (self.nodes.where(F.col("body_ok") & F.col("f_error").isNull()
                                    & parse_date(F.col("datemut_text")).isNull())
                   .select(*ANSWER, _path(f).alias("path"), F.lit("date").alias("field")).distinct())
        return failing.select(*ANSWER, "_r.path", "_r.field").unionByName(undated)

    def date_rejects(self) -> DataFrame:
        rows = self.emitted_parcels().where(parse_date(F.col("datemut_text")).isNull())
        return rows.select(*ANSWER, F.lit("date").alias("stage"),
                           _path(*[F.col(c) for c in POSITIONS]).alias("path"),
                           F.lit("datemut").alias("field"))


def structural_levels(responses: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every feature, disposition and parcel element, whatever the validity of its parents."""
    features = feature_rows(parse_answers(saved_answers(responses)))
    dispositions = disposition_rows(features)
    return features, dispositions, parcel_rows(dispositions)


def class_entries(dcnt: Column) -> Column:
    """The valid land-use entries of ``dcnt``: objects with a string ``libregroupement`` and a number ``surface >= 1``.

    Typed values are a fraction of the JSON elements' size: each of those carries the
    field names of its whole answer.
    """
    def entry(c: Column, position: Column) -> Column:
        surface, libelle = J.get(c, "$.surface"), J.as_string(J.get(c, "$.libregroupement"))
        return F.when(J.is_object(c) & libelle.isNotNull() & J.number_at_least(surface, 1.0), F.struct(
            position.alias("class_pos"), libelle.alias("libelle"), J.as_number(surface).alias("surface")))

    return F.filter(F.transform(dcnt, entry), lambda e: e.isNotNull())


def valid_classes(parcels: DataFrame) -> DataFrame:
    """One row per land-use entry that ``class_entries`` found for the parcels."""
    return parcels.select(*[c for c in parcels.columns if c != "_dcnt"], F.inline("_dcnt"))


# --- query-shaped views -------------------------------------------------------------

def response_features(responses: DataFrame) -> DataFrame:
    features, _, _ = structural_levels(responses)
    return features.select(*RESPONSE_KEY, "feature_pos", "body_ok", "is_object", "has_properties")


def transaction_project(responses: DataFrame) -> DataFrame:
    f = structural_levels(responses)[0].where(F.col("is_object") & F.col("has_properties"))
    valid = (F.col("vefa").isNotNull() & F.col("datemut_text").isNotNull()
             & F.col("typologie").isNotNull() & F.col("nature").isNotNull()
             & F.col("n_dispositions").isNotNull())
    return f.select(*RESPONSE_KEY, "feature_pos", "vefa", "datemut_text", "typologie", "nature",
                    "n_dispositions", valid.alias("valid"))


def disposition_explode(responses: DataFrame) -> DataFrame:
    d = structural_levels(responses)[1]
    valid = (F.col("d_is_object") & F.col("idmutation").isNotNull()
             & F.col("valeurfonc").isNotNull() & F.col("n_parcels").isNotNull())
    return d.select(*RESPONSE_KEY, "feature_pos", "disposition_pos",
                    F.col("d_is_object").alias("is_object"), "idmutation", "valeurfonc",
                    "n_parcels", valid.alias("valid"))


def parcel_explode(responses: DataFrame) -> DataFrame:
    p = structural_levels(responses)[2]
    valid = (F.col("p_is_object") & F.col("idpar").isNotNull() & F.col("vendu").isNotNull()
             & F.col("has_dcnt") & F.col("address_ok"))
    return p.select(*RESPONSE_KEY, *POSITIONS, F.col("p_is_object").alias("is_object"), "idpar",
                    "vendu", "has_dcnt", "address_ok", valid.alias("valid"))


def first_address(responses: DataFrame) -> DataFrame:
    p = structural_levels(responses)[2].where("address_ok")
    return p.select(*RESPONSE_KEY, *POSITIONS, *ADDRESS_FIELDS)


def class_explode(responses: DataFrame) -> DataFrame:
    p = structural_levels(responses)[2].where("has_dcnt").withColumn("_dcnt", class_entries(F.col("_dcnt")))
    return valid_classes(p).select(*RESPONSE_KEY, *POSITIONS, "class_pos", "libelle", "surface")


def date_parse(responses: DataFrame) -> DataFrame:
    texts = (transaction_project(responses).where(F.col("datemut_text").isNotNull())
             .select("datemut_text").distinct())
    d = parse_date(F.col("datemut_text"))
    return texts.select("datemut_text", d.alias("datemut"), F.unix_date(d).alias("day_number"))


def flatten_responses(responses: DataFrame) -> DataFrame:
    return Walk(responses).staged_parcels().drop("_dcnt", "_answer")


def flatten_classes(responses: DataFrame) -> DataFrame:
    return valid_classes(Walk(responses).staged_parcels()).select(
        *RESPONSE_KEY, *POSITIONS, "class_pos", "libelle", "surface")


def flatten_rejects(responses: DataFrame) -> DataFrame:
    w = Walk(responses)
    stops = w.stops().select(*RESPONSE_KEY, F.lit("truncate").alias("stage"), "path", "field")
    return stops.unionByName(w.date_rejects().drop("_answer"))


def record_validate(responses: DataFrame) -> DataFrame:
    """Per answer: whether it was cut short, where, and what was kept or skipped before."""
    w = Walk(responses)
    nodes = w.nodes
    f, dp, pp = F.col("feature_pos"), F.col("disposition_pos"), F.col("parcel_pos")
    kept = (pp.isNotNull() & F.col("p_is_object") & F.col("p_error").isNull()
            & w._before_stop(_position(f, dp, pp)))
    skipped = ((dp.isNotNull() & ~F.col("d_is_object") & w._before_stop(_position(f, dp, F.lit(-1))))
               | (pp.isNotNull() & ~F.col("p_is_object") & w._before_stop(_position(f, dp, pp))))
    per_answer = nodes.groupBy(*ANSWER).agg(
        F.max("_stop.path").alias("first_error"),
        F.count_if(kept).alias("kept_parcels"), F.count_if(skipped).alias("skipped_elements"))
    # Answers with an empty features array have no node row.
    out = w.answers.select(*ANSWER).join(per_answer, list(ANSWER), "left")
    return out.select(*RESPONSE_KEY, F.col("first_error").isNotNull().alias("truncated"),
                      "first_error",
                      F.coalesce("kept_parcels", F.lit(0)).cast("bigint").alias("kept_parcels"),
                      F.coalesce("skipped_elements", F.lit(0)).cast("bigint").alias("skipped_elements"))


def assign_row_ids(rows: DataFrame) -> DataFrame:
    """Dense ids from 0 per run, in (zone, tile, positions) order, without a global sort.

    Offsets are computed on small tables: zone row counts are summed in zone
    order within each run, tile counts in tile order within each zone; a row's
    id is its zone offset, plus its tile offset, plus its rank inside its tile.
    The result does not depend on partitioning or input order.
    """
    per_tile = rows.groupBy(*RESPONSE_KEY).agg(F.count(F.lit(1)).alias("_n"))
    per_zone = per_tile.groupBy("run_id", "zone_id").agg(F.sum("_n").alias("_zn"))
    zone_off = per_zone.withColumn(
        "_zoff", F.coalesce(F.sum("_zn").over(
            Window.partitionBy("run_id").orderBy("zone_id").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    tile_off = per_tile.withColumn(
        "_toff", F.coalesce(F.sum("_n").over(
            Window.partitionBy("run_id", "zone_id").orderBy("tile_path")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = (tile_off.join(zone_off.select("run_id", "zone_id", "_zoff"), ["run_id", "zone_id"])
               .select(*RESPONSE_KEY, (F.col("_zoff") + F.col("_toff")).alias("_off")))
    ties = ["_answer"] if "_answer" in rows.columns else []
    in_tile = Window.partitionBy(*RESPONSE_KEY).orderBy(*POSITIONS, *ties)
    return (rows.join(offsets, list(RESPONSE_KEY))
            .withColumn("idg", (F.col("_off") + F.row_number().over(in_tile) - 1).cast("bigint"))
            .drop("_off"))


def surrogate_key(responses: DataFrame) -> DataFrame:
    rows = Walk(responses).staged_parcels().select(*ANSWER, *POSITIONS)
    return assign_row_ids(rows).drop("_answer")
