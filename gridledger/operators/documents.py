"""Document framing of staged files.

A staged file normally holds one JSON envelope, but some hold an outer JSON
array of envelopes and a few hold several documents one after another.  Every
file is first parsed as one document.  Where that fails, the text is cut
between its documents, and every piece must then parse as exactly one document;
text that is not JSON fails the query.  All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.names import stage_name
from gridledger.functions.variant import only_document, parse_document

#: Ends of JSON values: a string, a closing bracket, or a number or word.
_VALUE_END = r'(?:"(?:[^"\\]++|\\.)*+"|[}\]]|[^\s"{}\[\],:]++)'
#: Inside a document, a comma, colon or bracket stands between a value's end and the next value's start.
_NEXT_VALUE = r'[ \t\n\r]*+[^\s}\],:]'
#: From the last cut (or the start) to the end of a document that another one follows.
_BEFORE_CUT = rf'\G((?:{_VALUE_END}(?!{_NEXT_VALUE})|[\s,:{{\[]++)*+{_VALUE_END})[ \t\n\r]*+(?=[^\s}}\],:])'
#: A control character that JSON text can't hold unescaped.
_CUT = "\x1e"


def split_documents(text: Column) -> Column:
    """The texts of JSON documents that stand one after another.

    Text that is no such sequence gives at least one piece that is not JSON.
    """
    return F.split(F.regexp_replace(text, _BEFORE_CUT, "$1" + _CUT), _CUT)


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def strip_outer_array(df: DataFrame, col: str = "json_data") -> DataFrame:
    """One row per element when a variant document is a JSON array, the row
    itself otherwise; an empty array gives no row."""
    elements = F.coalesce(_as_array(F.col(col)), F.array(F.col(col)))
    others = [c for c in df.columns if c != col]
    out = df.select(*others, F.explode_outer(elements).alias(col))
    return out.where(F.col(col).isNotNull())


def frame_files(stage: DataFrame, content: str = "content") -> DataFrame:
    """Add per-file framing columns to a stage DataFrame.

    ``top_documents``: the top-level JSON documents (array<variant>);
    ``documents``: those documents with each JSON array replaced by its
    elements; ``shape``: 'array', 'multi' or 'object'.
    """
    one_by_one = F.transform(split_documents(F.col(content)), parse_document)
    framed = stage.withColumn("top_documents", F.coalesce(only_document(F.col(content)), one_by_one))
    framed = framed.withColumn(
        "top_documents",
        F.when(F.size("top_documents") > 0, F.col("top_documents"))
        .otherwise(F.raise_error(F.concat(F.lit("no JSON document in "), F.col("path")))))
    elements = F.flatten(F.transform(
        "top_documents", lambda t: F.coalesce(_as_array(t), F.array(t))))
    shape = (F.when(F.size("top_documents") > 1, F.lit("multi"))
             .when(_as_array(F.col("top_documents")[0]).isNotNull(), F.lit("array"))
             .otherwise(F.lit("object")))
    return framed.withColumn("documents", elements).withColumn("shape", shape)


def stage_documents(stage: DataFrame, keep: tuple[str, ...] = (), with_text: bool = False) -> DataFrame:
    """One row per document of every staged file.

    Columns: ``file_name`` (path without its folder), ``doc_index`` (from 0 in
    text order, array elements in array order), ``doc`` (variant), plus any
    ``keep`` columns of the stage.  With ``with_text``, ``json_data`` holds the
    document's JSON text: the file's own text when the file is one object (no
    re-serialisation), else the element serialised from its parsed value.
    """
    framed = frame_files(stage.withColumn("file_name", stage_name(F.col("path"))))
    if with_text:
        texts = (F.when(F.col("shape") == "object", F.array(F.col("content")))
                 .otherwise(F.transform("documents", lambda d: F.to_json(d))))
        items = F.zip_with("documents", texts,
                           lambda d, t: F.struct(d.alias("doc"), t.alias("json_data")))
    else:
        items = F.transform("documents", lambda d: F.struct(d.alias("doc")))
    # The outer form plus a filter keeps the optimizer from inferring a
    # non-empty-array filter and pushing it (with the whole parse) below.
    exploded = (framed.select("file_name", *keep, F.posexplode_outer(items).alias("doc_index", "_d"))
                .where(F.col("doc_index").isNotNull()))
    return exploded.select("file_name", *keep, "doc_index", "_d.*")


def documents_as_text(docs: DataFrame) -> DataFrame:
    """``read_stage_documents`` columns: file_name, doc_index, json_data."""
    return docs.select("file_name", F.col("doc_index").cast("int"), "json_data")
