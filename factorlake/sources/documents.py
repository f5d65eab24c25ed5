"""Company-facts documents: one JSON object per company, with records nested by taxonomy, tag and unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.functions.columns import evaluate_once
from factorlake.functions.identifiers import is_digits, normalize_cik
from factorlake.sources.folders import Folder
from factorlake.sources.json_text import with_parsed_json

HTTP_OK = 200
HTTP_NOT_FOUND = 404

_RECORD_STRING_FIELDS = ("start", "end", "fp", "filed", "form", "accn")
_NON_STRING_JSON_PATTERN = r"\A(?:[\[{]|(?:true|false|-?[0-9.]+(?:[eE].*)?)\z)"


def _document_schema(text_type: str) -> str:
    """Return the document schema as DDL, using ``text_type`` as the type of the string fields."""
    record_type = f"struct<val: double, fy: int, {', '.join(f'{name}: {text_type}' for name in _RECORD_STRING_FIELDS)}>"
    tag_type = f"struct<label: {text_type}, units: map<string, array<{record_type}>>>"
    return f"struct<cik: variant, entityName: {text_type}, facts: map<string, map<string, {tag_type}>>>"


def _cik_from_file_name(path_col: str) -> Column:
    """Extract the CIK from a file name such as ``123.json`` or ``CIK123.json``; null for other names."""
    return F.nullif(
        F.regexp_extract(path_col, r"(?i)(?:\A|/)(?:CIK)?([0-9]+)\.json\z", 1),
        F.lit(""),
    )


def read_document_files(
    spark: SparkSession, path: str, companies: DataFrame | None = None
) -> DataFrame:
    """Recursively read all ``.json`` files, including hidden ones, as ``file_name, modified_at, body``.

    If ``companies`` is given, only files whose names match one of its CIKs after normalization are opened.
    """
    folder = Folder(spark, path, ".json")
    selected_files = None
    if companies is not None:
        manifest = folder.manifest().withColumn(
            "cik", normalize_cik(_cik_from_file_name("relative_path"))
        )
        selected_files = manifest.join(
            companies.select(normalize_cik("cik").alias("cik")).distinct(),
            "cik",
            "left_semi",
        )
    return folder.contents(selected_files).selectExpr(
        "relative_path as file_name", "modified_at", "string(content) as body"
    )


def read_company_facts(
    spark: SparkSession, path: str, companies: DataFrame | None = None
) -> DataFrame:
    """Return :func:`read_document_files` output as successful fetches, timestamped by file modification time.

    The requested CIK comes from the file name, falling back to the body. A file with neither gets a placeholder based
    on its name, so it is quarantined without colliding with another file's key.
    """
    body_cik = F.nullif(
        F.regexp_extract(F.get_json_object("body", "$.cik"), r"\A[0-9]+\z", 0),
        F.lit(""),
    )
    placeholder_cik = F.concat(F.lit("unknown in "), "file_name")
    return read_document_files(spark, path, companies).select(
        F.xxhash64("file_name").alias("fetch_id"),
        F.coalesce(_cik_from_file_name("file_name"), body_cik, placeholder_cik).alias(
            "cik"
        ),
        F.col("modified_at").alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        "body",
    )


def _flatten_tags_sql(facts_col: str) -> str:
    return f"flatten(transform(array_compact(map_values({facts_col})), tags -> map_values(tags)))"


def _flatten_records_sql(facts_col: str) -> str:
    arrays_sql = f"flatten(transform(array_compact({_flatten_tags_sql(facts_col)}.units), units -> map_values(units)))"
    return f"flatten(array_compact({arrays_sql}))"


def record_count(facts_col: str) -> Column:
    """Count the records in ``facts_col`` across all taxonomies, tags and units."""
    return F.expr(f"bigint(array_size({_flatten_records_sql(facts_col)}))")


def _any_string_field_sql(document_sql: str, condition: str, reduce: str = "") -> str:
    """Build SQL that checks whether any string field, bound to ``member``, satisfies ``condition``.

    ``reduce`` optionally names a SQL array function applied first to reduce the number of values checked.
    """
    record_fields = ", ".join(f"records.{name}" for name in _RECORD_STRING_FIELDS)
    values_sql = f"""flatten(array_compact(concat(
        array(array(doc.entityName), {_flatten_tags_sql("doc.facts")}.label),
        transform(array({_flatten_records_sql("doc.facts")}), records -> concat({record_fields})))))"""
    return f"exists(array({document_sql}), doc -> exists({reduce}({values_sql}), member -> {condition}))"


def _has_mistyped_string_sql() -> str:
    """Build SQL that checks whether any string field holds a number, boolean, array or object.

    Spark silently coerces any JSON value into a string field. Only the rare documents with a string
    that looks like another JSON type are parsed again, using variants to preserve the original types.
    """
    precheck_sql = _any_string_field_sql(
        "document",
        f"member rlike r'{_NON_STRING_JSON_PATTERN}'",
        reduce="array_distinct",
    )
    variant_doc_sql = f"from_json(body, '{_document_schema('variant')}')"
    type_check_sql = _any_string_field_sql(
        variant_doc_sql, "schema_of_variant(member) not in ('STRING', 'VOID')"
    )
    return f"if({precheck_sql}, {type_check_sql}, false)"


def parse_documents(fetches: DataFrame) -> DataFrame:
    """Parse each fetch's body, adding its ``facts`` and a validation status in ``verdict``.

    The status is the first match among ``malformed``, ``no_cik``, ``wrong_cik`` (the body's CIK differs
    from ``cik``), ``no_facts`` and ``ok``. Invalid bodies never fail the job. If the input has no
    ``cik`` column, it is derived from each body's CIK, which must then be all digits.
    """
    parsed_df = with_parsed_json(
        fetches, F.col("body"), _document_schema("string"), "document"
    )
    cik_type = F.expr("coalesce(schema_of_variant(document.cik), 'VOID')")
    cik_text = F.expr("try_cast(document.cik as string)")
    is_valid_cik_type = cik_type.rlike("^(VOID|BIGINT|DECIMAL|DOUBLE)") | is_digits(
        cik_text
    )
    if "cik" not in fetches.columns:
        # Variants drop trailing decimal zeros, so read the rare decimal CIK from the raw JSON instead.
        raw_cik = F.when(
            cik_type.startswith("DECIMAL"), F.get_json_object("body", "$.cik")
        ).otherwise(cik_text)
        parsed_df = parsed_df.withColumn(
            "cik", F.when(is_digits(raw_cik), normalize_cik(cik_text))
        )
    status = (
        F.when(
            ~is_valid_cik_type
            | F.expr(f"document is null or {_has_mistyped_string_sql()}"),
            "malformed",
        )
        .when((cik_type == "VOID") | F.isnull("cik"), "no_cik")
        .when(normalize_cik(cik_text) != normalize_cik("cik"), "wrong_cik")
        .when(F.isnull("document.facts"), "no_facts")
        .otherwise("ok")
    )
    return parsed_df.select(
        *parsed_df.drop("document").columns,
        "document.facts",
        evaluate_once(status).alias("verdict"),
    )
