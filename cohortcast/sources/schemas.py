"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Column groups of the site's files, in file order.
ANSWER_FLAGS = ("is_good", "is_rec", "is_dest", "has_img", "has_video")
ANSWER_COUNTS = (
    "word_count",
    "reci_cheer",
    "reci_uncheer",
    "reci_comment",
    "reci_mark",
    "reci_tks",
    "reci_xxx",
    "reci_no_help",
    "reci_dis",
)
MEMBER_TRAITS = tuple(f"uf_b{number}" for number in range(1, 6))
MEMBER_CATEGORIES = tuple(f"uf_c{number}" for number in range(1, 6))

# Id-list columns mapped to their token prefix.
QUESTION_LISTS = {
    "title_t1": "SW",
    "title_t2": "W",
    "desc_t1": "SW",
    "desc_t2": "W",
    "topic": "T",
}
ANSWER_LISTS = {"ans_t1": "SW", "ans_t2": "W"}

TOKEN_VECTOR_WIDTH = 64
IMAGE_SHAPE = (8, 8)
IMAGE_WIDTH = IMAGE_SHAPE[0] * IMAGE_SHAPE[1]

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _make_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "invites": _make_schema(row_id=_LONG, qid=_TEXT, uid=_TEXT, dt=_TEXT, label=_INT),
    "invites_eval": _make_schema(row_id=_LONG, qid=_TEXT, uid=_TEXT, dt=_TEXT),
    "invites_eval2": _make_schema(row_id=_LONG, qid=_TEXT, uid=_TEXT, dt=_TEXT),
    "questions": _make_schema(
        qid=_TEXT, q_dt=_TEXT, **dict.fromkeys(QUESTION_LISTS, _TEXT)
    ),
    "answers": _make_schema(
        aid=_TEXT,
        qid=_TEXT,
        uid=_TEXT,
        ans_dt=_TEXT,
        **dict.fromkeys(ANSWER_LISTS, _TEXT),
        **dict.fromkeys(ANSWER_FLAGS + ANSWER_COUNTS, _INT),
    ),
    "members": _make_schema(
        uid=_TEXT,
        gender=_TEXT,
        creat_keyword=_TEXT,
        level=_DOUBLE,
        hot=_DOUBLE,
        reg_type=_INT,
        reg_plat=_INT,
        freq=_TEXT,
        **dict.fromkeys(MEMBER_TRAITS, _INT),
        **dict.fromkeys(MEMBER_CATEGORIES, _TEXT),
        score=_DOUBLE,
        follow_topic=_TEXT,
        inter_topic=_TEXT,
    ),
    "token_vectors": _make_schema(id=_TEXT, embed=_TEXT),
    "export_lines": _make_schema(line_id=_LONG, file_name=_TEXT, line=_TEXT),
    "digit_images": _make_schema(image_id=_LONG, pixels=ArrayType(_DOUBLE), label=_INT),
    "forum_posts": _make_schema(
        post_id=_LONG, category=_TEXT, portion=_TEXT, body=_TEXT
    ),
    "stop_words": _make_schema(word=_TEXT),
}


def file_schema(table: str) -> StructType:
    """Return the schema of a table's text file, excluding ``row_id``, which is derived from line order."""
    return StructType([field for field in SCHEMAS[table] if field.name != "row_id"])
