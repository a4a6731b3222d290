"""Column expressions for parsing names and delimited lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    explode,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
)

MATE_SUFFIX = r"_[12]\.fastq(?:\.gz)?"


def split_list(text: Column | str, trim: bool = True) -> Column:
    """Split a ``;``-separated list, preserving order, trimming spaces and dropping empty elements.

    With ``trim=False`` the elements are left unchanged, to match databases whose lists were
    split without trimming.
    """
    if not trim:
        return split(text, ";")
    return array_remove(split(F.trim(text), " *; *"), "")


def prevent_inlining(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters."""
    return explode(array(value))


def first_word(text: Column | str) -> Column:
    """Extract the text before the first ASCII whitespace character."""
    return regexp_extract(text, r"^\S*", 0)


def parse_assembly_isolate(file_name: Column | str) -> Column:
    """Extract the isolate from a FASTA file name: the part before the first ``.``."""
    return substring_index(file_name, ".", 1)


def parse_fastq_isolate(file_name: Column | str) -> Column:
    """Extract the isolate from a FASTQ mate file name: the part before the first ``.`` or ``_``."""
    return substring_index(parse_assembly_isolate(file_name), "_", 1)


def parse_fastq_sample(file_name: Column | str) -> Column:
    """Extract the sample from a FASTQ mate file name: everything before the mate suffix."""
    return regexp_replace(file_name, rf"{MATE_SUFFIX}\z", "")


def parse_mate_number(file_name: Column | str) -> Column:
    """Extract the mate number from a FASTQ file name: the digit before ``.fastq``."""
    return regexp_extract(file_name, r"(\d)\.fastq", 1).try_cast("int")
