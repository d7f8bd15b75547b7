"""Page extraction: one Arrow pass parses each archived page once.

The only Python in the ingest job is ``functions.wikihtml.read_page``, run
per page inside ``mapInArrow``.  It returns texts and the problem section's
images; every later decision (diagram flag, answer choices, counts, outcome)
is a Column expression, so it stays in whole-stage code generation.

The raw ``html`` column never leaves the scan task: the pass takes the page
metadata along and drops the HTML, so later shuffles move only extracted
text.  A page that cannot be read becomes a row with ``parse_error`` set; it
never fails the task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import wikihtml
from .common import spread_for_python

IMAGE_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("src", T.StringType()),
            T.StructField("alt", T.StringType()),
            T.StructField("cls", T.StringType()),
            T.StructField("width", T.StringType()),
            T.StructField("height", T.StringType()),
        ]
    )
)

EXTRACTED_FIELDS = [
    T.StructField("has_content", T.BooleanType()),
    T.StructField("has_problem_heading", T.BooleanType()),
    T.StructField("problem_text", T.StringType()),
    T.StructField("solution_text", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("images", IMAGE_TYPE),
    T.StructField("parse_error", T.StringType()),
]

# Answer choices written inline as text "(A) .. (E) ..", searched in the problem text.
INLINE_CHOICES = r"(?s)\(A\)\s*.+?\(B\)\s*.+?\(C\)\s*.+?\(D\)\s*.+?\(E\)\s*.+"
# Answer choices as one LaTeX line "$\textbf{(A)}$ .. $\textbf{(E)}$ ..", searched in the full text.
LATEX_CHOICES = r"(?s)\$\\textbf\{?\(A\)\}?\$.+?\$\\textbf\{?\(E\)\}?\$[^\n]*"


def _read_batches(batches):
    import pyarrow as pa

    image_fields = [pa.field(f.name, pa.string()) for f in IMAGE_TYPE.elementType.fields]
    for batch in batches:
        cols = dict(zip(batch.schema.names, batch.columns, strict=True))
        html = cols.pop("html")
        out = {name: [] for name in (f.name for f in EXTRACTED_FIELDS)}
        for page in html:  # one page at a time becomes a Python string
            try:
                row = wikihtml.read_page(page.as_py() or "")
                row["parse_error"] = None
            except Exception as exc:  # a broken page is reported in its row, never fails the task
                row = {"has_content": False, "has_problem_heading": False, "problem_text": "",
                       "solution_text": "", "full_text": "", "images": [],
                       "parse_error": f"parse_failed: {type(exc).__name__}: {exc}"}
            for name in out:
                out[name].append(row[name])
        out["images"] = pa.array(out["images"], type=pa.list_(pa.struct(image_fields)))
        read = pa.RecordBatch.from_pydict(cols | out)
        # The pages are let go before the next ones come.
        del batch, cols, html, out
        yield read


def extract_pages(pages: DataFrame) -> DataFrame:
    """Parse every page once; keep the other input columns, replace ``html`` by extracted fields.

    Output columns: the input's columns except ``html``, then has_content,
    has_problem_heading, problem_text, solution_text, full_text, images and
    parse_error.
    """
    keep = [f for f in pages.schema.fields if f.name != "html"]
    schema = T.StructType(keep + EXTRACTED_FIELDS)
    ordered = spread_for_python(pages.select(*[f.name for f in keep], "html"))
    return ordered.mapInArrow(_read_batches, schema)


def write_extraction(extracted: DataFrame, path: str) -> DataFrame:
    """Write extracted pages to ``path`` and read them back, each with a number of its own, ``page_row``.

    Jobs that use the extraction in more than one branch read it from there,
    so pages are parsed once, and a lost executor costs a re-read, not a re-parse.
    """
    extracted.withColumn("page_row", F.monotonically_increasing_id()).write.parquet(path)
    return extracted.sparkSession.read.parquet(path)


def image_is_figure(img: Column) -> Column:
    """An image is a figure unless it is a formula image or the site logo.

    It counts when neither its source nor any of its classes mentions
    ``latex`` (any case) and the source is not the ``AMC_Logo`` image; when
    its alt text holds ``[asy]`` or ``asymptote`` (any case); or when width
    and height are both plain numbers above 100.
    """
    src, alt, cls = img["src"], img["alt"], img["cls"]
    plain = (
        ~F.lower(src).contains("latex")
        & ~F.lower(cls).contains("latex")
        & ~src.contains("AMC_Logo")
    )
    drawn = F.lower(alt).contains("[asy]") | F.lower(alt).contains("asymptote")
    w, h = img["width"], img["height"]
    digits = w.rlike("^[0-9]+$") & h.rlike("^[0-9]+$")
    large = F.when(digits, (w.try_cast("double") > 100) & (h.try_cast("double") > 100)).otherwise(F.lit(False))
    return plain | drawn | F.coalesce(large, F.lit(False))


def has_diagram(images: str = "images") -> Column:
    """True when any image of the problem section is a figure."""
    return F.coalesce(F.exists(F.col(images), image_is_figure), F.lit(False))


def answer_choices(problem_text: str = "problem_text", full_text: str = "full_text") -> Column:
    """The (A)..(E) span of the problem text, else the LaTeX choice line of the page; NULL when neither.

    The inline pattern is only tried on texts holding ``(E)``, which keeps its
    lazy gaps from backtracking over texts that cannot match.
    """
    p, full = F.col(problem_text), F.col(full_text)
    inline = F.when(p.contains("(E)"), F.regexp_extract(p, INLINE_CHOICES, 0)).otherwise(F.lit(""))
    latex = F.when(full.contains("textbf"), F.regexp_extract(full, LATEX_CHOICES, 0)).otherwise(F.lit(""))
    return F.nullif(F.trim(F.when(inline != "", inline).otherwise(latex)), F.lit(""))


def page_sections(extracted: DataFrame) -> DataFrame:
    """Problem, first-solution and full text of each page; NULL without an article container."""
    texts = [F.when(F.col("has_content"), F.col(c)).alias(c) for c in ("problem_text", "solution_text", "full_text")]
    return extracted.select("page_id", "url", *texts)


def problem_revisions(extracted: DataFrame) -> DataFrame:
    """Per problem URL, each run of successive pages whose problem and solution texts stay the same.

    Pages are taken in the order they were fetched, and those without a
    problem text are left out.  Digests stand for the texts while pages are
    compared, so texts move only for the first page of each revision.
    """
    pages = extracted.where(F.col("has_content") & (F.col("problem_text") != ""))
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    slim = pages.select(
        "url", "page_id", "fetched_at", F.sha2("problem_text", 256).alias("_p"), F.sha2("solution_text", 256).alias("_s")
    )
    for digest, changed in (("_p", "problem_changed"), ("_s", "solution_changed")):
        slim = slim.withColumn(changed, F.coalesce(F.lag(digest).over(order) != F.col(digest), F.lit(False)))
    starts = F.lag("page_id").over(order).isNull() | F.col("problem_changed") | F.col("solution_changed")
    slim = slim.withColumn("_start", starts).withColumn("revision", F.count_if("_start").over(order).cast("int"))
    revisions = slim.groupBy("url", "revision").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count(F.lit(1)).alias("pages"),
        F.bool_or("problem_changed").alias("problem_changed"), F.bool_or("solution_changed").alias("solution_changed"),
        F.max(F.when(F.col("_start"), F.col("page_id"))).alias("page_id"),
    )
    return revisions.join(pages.select("page_id", "problem_text", "solution_text"), "page_id").drop("page_id")


def page_content_flag(extracted: DataFrame) -> DataFrame:
    return extracted.select("page_id", "url", "has_content")


def has_diagram_flag(extracted: DataFrame) -> DataFrame:
    """Diagram flag of each page that has an article container, with the image counts behind it."""
    return extracted.where("has_content").select(
        "page_id", "url",
        has_diagram().alias("has_diagram"),
        F.size("images").cast("int").alias("images_in_scope"),
        F.size(F.filter("images", image_is_figure)).cast("int").alias("figure_images"),
    )


def answer_choices_extract(extracted: DataFrame) -> DataFrame:
    """Answer-choice span of each page with a container, and where it was found."""
    choices = answer_choices()
    inline_found = F.col("problem_text").contains("(E)") & (
        F.regexp_extract("problem_text", INLINE_CHOICES, 0) != ""
    )
    return extracted.where("has_content").select(
        "page_id", "url",
        choices.alias("answer_choices"),
        F.when(choices.isNull(), F.lit(None).cast("string"))
        .when(inline_found, F.lit("problem_text"))
        .otherwise(F.lit("latex_line"))
        .alias("found_in"),
    )
