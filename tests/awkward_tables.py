"""The small test tables extended with synthetic edge cases: malformed text, nulls,
extreme ids, and duplicate groups that make up a third of a table."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortcast.sources.schemas import (
    ANSWER_COUNTS,
    ANSWER_FLAGS,
    QUESTION_LISTS,
    SCHEMAS,
)

MALFORMED_TIMES = [
    None,
    "",
    "d3865-H1",
    "D3865-H1 ",
    "D3865",
    "D-H1",
    "D1234567890-H1",
    "D٣٨٦٥-H1",
    "D3865-H1-H2",
]
MALFORMED_LISTS = [
    None,
    "",
    "T1,",
    ",T1",
    "t1",
    "T1, T2",
    "W1",
    "T",
    "T1234567890",
    "-1,T1",
    "T١",
    " -1",
]
WEIGHT_LISTS = [
    "T1:1.5,T2:1,T01:2",
    "T9:2,T1:2",
    "T1:-0.0,T2:0",
    "T3:4.5E-4,T4:-2e+3",
    "T1:nan",
    "T1:",
    "T1:1.",
    "-1",
]
LARGEST_ID = 2**63 - 1


def _edge_case_rows(table: str, rows: list[dict]) -> list[dict]:
    base_row = rows[0]
    if table.startswith("invites"):
        day = 3863 if table == "invites" else 3870
        cases = [{"dt": time} for time in MALFORMED_TIMES] + [
            {"dt": "D000003862-H099"},
            {"qid": "q1"},
            {"uid": "Mé"},
        ]
        cases += [
            {"uid": f"M0{n}", "qid": f"Q0{n % 3}", "dt": f"D{day - n}-H1"}
            for n in range(len(MALFORMED_LISTS))
        ]
        cases += [
            {"uid": "M00", "qid": "Q0long", "label": None, "dt": time}
            for time in ("D3850-H1", "D3866-H1")
        ]
        duplicates = [{"dt": f"D{day}-H7"}] * (len(rows) // 2)
        return [
            base_row | override | {"row_id": LARGEST_ID - n}
            for n, override in enumerate(cases + duplicates)
        ]
    if table == "questions":
        cases = [
            {"qid": f"Q0{n}", "topic": text, "q_dt": MALFORMED_TIMES[n % 9]}
            for n, text in enumerate(MALFORMED_LISTS, start=2)
        ]
        long_lists = {
            name: ",".join([f"{prefix}7"] * 20_000)
            for name, prefix in QUESTION_LISTS.items()
        }
        cases += [
            {"qid": "Q00", "topic": "-1"},
            {"qid": "Q01", "topic": "T1,T1,T2,T9"},
            {"qid": "Q0long"} | long_lists,
        ]
        return [base_row | override for override in cases]
    if table == "answers":
        null_fields = dict.fromkeys(ANSWER_FLAGS + ANSWER_COUNTS)
        cases = [{"ans_dt": time} for time in MALFORMED_TIMES] + [
            {"uid": None},
            {"qid": "unknown"},
        ]
        cases += [
            null_fields | {"uid": "M00", "qid": "Q02", "ans_dt": "D3850-H1"},
            {"word_count": 2**31 - 1},
        ]
        return [
            base_row | override
            for override in cases + [{"ans_dt": "D3812-H3"}] * (len(rows) // 2)
        ]
    if table == "members":
        scores = [-5.5, -0.0, 0.5, 1, 10, 100, 300, 350, 400, 600, 601, None]
        followed_topics = ["-1", "T1,T1,T9", *MALFORMED_LISTS]
        categories = [
            "",
            "B10",
            "B2",
            "b2",
            "B2 ",
            "\u00e9",
            "e\u0301",
            "\uffee",
            "\U0001f600",
            "a=b",
            None,
            "it's",
        ]
        return [
            base_row
            | {
                "uid": f"M0{n}",
                "score": score,
                "follow_topic": followed_topics[n],
                "inter_topic": WEIGHT_LISTS[n % 8],
            }
            | {"uf_c1": categories[n], "level": -0.0, "hot": None, "uf_b1": None}
            for n, score in enumerate(scores)
        ]
    if table == "token_vectors":
        vectors = ["  1" * 64 + " ", "1 " * 63, "1 " * 65, "nan" + " 1" * 63]
        return [
            {"id": token, "embed": text}
            for token, text in zip(["sw1", "T", "W01", "S1"], vectors)
        ]
    if table == "export_lines":
        member_line = "\t".join(
            [
                "M00",
                "",
                "-1",
                "1e5",
                "",
                "0",
                "-3",
                " new",
                *"01010",
                *"abcde",
                "-7.5",
                "T1,",
                '"',
            ]
        )
        lines_by_file = {
            "invites": [
                "",
                "\r",
                "\r\r",
                "\t\t\t",
                "Q1\tM1\t\t\r",
                "Q1\tM1\tx\t+1",
                "\ufeffQ1\tM1\t\t",
            ],
            "invites_eval": ["Q1\n\tM1\t"],
            "members": [
                member_line,
                member_line.replace("new", "old") + "\r",
                member_line.replace("1e5", "1e"),
            ],
            "answers": ["A1\tQ1" + "\t" * 18, "\tQ1" + "\t" * 18],
        }
        lines = [(file, line) for file in lines_by_file for line in lines_by_file[file]]
        return [
            {"line_id": 10**6 + n, "file_name": file, "line": line}
            for n, (file, line) in enumerate(lines)
        ]
    if table == "digit_images":
        valid_row = next(
            row
            for row in rows
            if row["pixels"] and len(row["pixels"]) == 64 and None not in row["pixels"]
        )
        cases = [
            {"pixels": pixels}
            for pixels in (
                None,
                [],
                [1.0] * 63,
                [1.0] * 65,
                [None] + [1.0] * 63,
                [0.0] * 64,
            )
        ]
        overrides = cases + [{"label": None}] + [{}] * (len(rows) // 2)
        return [
            valid_row | override | {"image_id": LARGEST_ID - n if n % 2 else -n - 1}
            for n, override in enumerate(overrides)
        ]
    if table == "forum_posts":
        valid_row = next(
            row for row in rows if row["body"] and row["category"] == "sky.comets"
        ) | {"portion": "train"}
        bodies = [
            None,
            "",
            " \n",
            "a b c",
            "Über_alles ÜBER_ALLES ½² x y",
            "über_alles ½²",
        ]
        overrides = (
            [{"body": body} for body in bodies]
            + [{"category": "Sky.comets"}]
            + [{}] * 20
        )
        return [
            valid_row | override | {"post_id": -n - 1}
            for n, override in enumerate(overrides)
        ]
    return []


def write(source_dir: str, output_dir: Path) -> None:
    for table in SCHEMAS:
        original = pq.read_table(f"{source_dir}/{table}.parquet")
        rows = original.to_pylist()
        combined = pa.Table.from_pylist(
            _edge_case_rows(table, rows) + rows, original.schema
        )
        pq.write_table(combined, output_dir / f"{table}.parquet")
