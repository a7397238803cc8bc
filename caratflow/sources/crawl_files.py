"""Product documents written by crawl runs.

A crawl file holds a JSON array of documents or a single document.  A
document has a ``product_id`` and one object per locale suffix (``com``,
``de``, ``co.uk``, ...) holding that locale's listing; scalar members such
as ``crawled_at`` are ignored.  Files that do not parse are skipped whole and
reported.  When a (product, locale) occurs more than once, the copy from the
latest file wins, then the later document in that file.
"""
from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caratflow.functions.json_text import (as_elements, as_members, is_array, is_object, quoted_numbers,
                                            with_strict_json)
from caratflow.functions.json_values import variant_double, variant_integer, variant_text
from caratflow.operators.dedupe import keep_one_per_key

STONE_TYPE = ("array<struct<option_id:string,option_type_id:string,sku:string,default_title:string,"
              "configure_quality:string,stone_group:string>>")
ALLOY_TYPE = "array<struct<option_id:string,option_type_id:string,colour:string,metal:string>>"

TEXT_FIELDS = ["product_name", "sku", "attribute_set", "type_id", "min_price", "max_price",
               "gold_weight", "none_metal_weight", "material_design", "collection", "collection_id",
               "product_type", "product_type_value", "category_name", "store_code", "gender"]
LISTING_COLUMNS = ["product_id", "suffix", "product_name", "sku", "attribute_set_id", "attribute_set",
                   "type_id", "min_price", "max_price", "gold_weight", "none_metal_weight",
                   "fixed_silver_weight", "material_design", "collection", "collection_id",
                   "product_type", "product_type_value", "category", "category_name", "store_code",
                   "gender", "stone", "color", "alloy", "media_image", "media_video"]


def _member(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$['{name}']", "variant")


def parsed_files(files: DataFrame) -> DataFrame:
    """file_name, written_at, content and its strict parse ``doc_root``."""
    return with_strict_json(files.select("file_name", "written_at", "content"), "content", "doc_root")


def skipped_files(files: DataFrame) -> DataFrame:
    """Files that hold no product documents, with the reason: ``empty`` (nothing but white
    space), ``not_documents`` (JSON, but neither an object nor an array) or ``invalid_json``."""
    root = F.col("doc_root")
    reason = (F.when(F.coalesce("content", F.lit("")).rlike(r"^[ \t\n\r]*\z"), "empty")
              .when(root.isNotNull(), "not_documents").otherwise("invalid_json"))
    return parsed_files(files).filter(~(is_object(root) | is_array(root))).select("file_name", reason.alias("reason"))


def crawl_documents(files: DataFrame) -> DataFrame:
    """One row per document with a non-empty product id, in any parsable
    file: file_name, written_at, doc_pos (0-based in the file), product_id,
    the document as a variant and as JSON text in its original member order,
    once more with its numbers quoted."""
    p = parsed_files(files).filter(F.col("doc_root").isNotNull())
    docs = F.when(is_array(F.col("doc_root")), as_elements(F.col("doc_root"))) \
        .otherwise(F.array(F.col("doc_root")))
    # member order is only kept by the text form; variants sort their keys
    def texts(content: Column) -> Column:
        return F.when(is_array(F.col("doc_root")), F.from_json(content, "array<string>")).otherwise(F.array(content))

    d = p.select("file_name", "written_at", F.posexplode(F.arrays_zip(docs.alias("doc"),
                                                                     texts(F.col("content")).alias("doc_text"),
                                                                     texts(quoted_numbers(F.col("content")))
                                                                     .alias("quoted_text")))
                 .alias("doc_pos", "d"))
    d = d.select("file_name", "written_at", "doc_pos", F.col("d.doc").alias("doc"),
                 F.col("d.doc_text").alias("doc_text"), F.col("d.quoted_text").alias("quoted_text"))
    d = d.filter(is_object(F.col("doc")))
    d = d.withColumn("product_id", variant_text(_member(F.col("doc"), "product_id")))
    return d.filter(F.col("product_id").isNotNull() & (F.col("product_id") != ""))


def locale_members(docs: DataFrame) -> DataFrame:
    """One row per object-valued member of each document: suffix and the
    listing variant, with the document's identifiers and its text."""
    m = docs.select("file_name", "written_at", "doc_pos", "product_id", "doc_text", "quoted_text",
                    F.explode(as_members(F.col("doc"))).alias("suffix", "listing"))
    return m.filter(is_object(F.col("listing"))).withColumn(
        "quoted_text", F.from_json("quoted_text", "map<string,string>")[F.col("suffix")])


def member_json_text(doc_text: Column, suffix: Column, member: str) -> Column:
    """JSON text of ``doc[suffix][member]`` as written (member order kept;
    variants would sort object keys)."""
    path = F.concat(F.lit("$['"), suffix, F.lit(f"'].{member}"))
    return F.call_function("get_json_object", doc_text, path)


NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def options_as_written(options: Column, written: Column, kind: str) -> Column:
    """A list of option records as ``kind``, an array of structs of strings, with numbers taken
    from ``written``, the same list with its numbers quoted."""
    names = re.findall(r"(\w+):string", kind)

    def record(plain: Column, quoted: Column) -> Column:
        return F.when(plain.isNotNull(), F.struct(*(
            F.when(quoted[n].rlike(NUMBER), quoted[n]).otherwise(plain[n]).alias(n) for n in names)))

    return F.zip_with(F.try_variant_get(options, "$", kind), F.try_variant_get(written, "$", kind), record)


def listing_fields(listing: Column, quoted_text: Column, renames: dict[str, str] | None = None) -> dict[str, Column]:
    """Typed listing columns read from a listing variant, by column name.

    ``renames`` maps a member name in the source to a column name (page
    payloads call the product name ``name``, for instance).  Text columns
    keep text (booleans as true/false, numbers as written in
    ``quoted_text``, the listing's JSON with its numbers quoted);
    attribute_set_id and category take integers or integral text;
    fixed_silver_weight takes any number; stone, color and alloy keep only
    their typed fields; media members keep their JSON text.
    """
    source = {col: member for member, col in (renames or {}).items()}

    def member(col: str) -> Column:
        return _member(listing, source.get(col, col))

    names = {f: source.get(f, f) for f in TEXT_FIELDS}
    written = F.from_json(quoted_text, ", ".join(f"`{name}` string" for name in names.values()))
    out = {f: F.when(written[name].rlike(NUMBER), written[name]).otherwise(variant_text(member(f)))
           for f, name in names.items()}
    out["attribute_set_id"] = variant_integer(member("attribute_set_id"))
    out["category"] = variant_integer(member("category"))
    out["fixed_silver_weight"] = variant_double(member("fixed_silver_weight"))
    for f in ("media_image", "media_video"):
        out[f] = variant_text(member(f))
    quoted = F.try_parse_json(quoted_text)
    for f, kind in (("stone", STONE_TYPE), ("color", ALLOY_TYPE), ("alloy", ALLOY_TYPE)):
        out[f] = options_as_written(member(f), _member(quoted, source.get(f, f)), kind)
    return out


def all_listings(files: DataFrame) -> DataFrame:
    """Every locale listing of every document, before deduplication, with
    file_name, written_at and doc_pos for ordering."""
    m = locale_members(crawl_documents(files))
    cols = listing_fields(F.col("listing"), F.col("quoted_text"))
    for media in ("media_image", "media_video"):
        cols[media] = member_json_text(F.col("doc_text"), F.col("suffix"), media)
    return m.select("file_name", "written_at", "doc_pos", "product_id", "suffix",
                    *[c.alias(n) for n, c in cols.items()])


def load_product_files(files: DataFrame) -> DataFrame:
    """One typed listing per (product_id, suffix); later recrawls win."""
    latest = [F.col("written_at").desc(), F.col("file_name").desc(), F.col("doc_pos").desc()]
    return keep_one_per_key(all_listings(files), ["product_id", "suffix"], latest).select(*LISTING_COLUMNS)
