"""Parsing SQL dump lines. The dump text below is made up for the tests."""

from __future__ import annotations

from datetime import datetime

from loadlens.sources import dump
from loadlens.sources.store import run_files

CREATE_TX = [
    "CREATE TABLE `tx` (",
    "  `tx_id` bigint NOT NULL,",
    "  `agent` varchar(64) DEFAULT NULL,",
    "  `script_id` bigint DEFAULT NULL,",
    "  `success` int DEFAULT NULL,",
    "  `err_msg` mediumtext,",
    "  `start_ts` datetime(6) DEFAULT NULL,",
    "  PRIMARY KEY (`tx_id`)",
    ") ENGINE=InnoDB DEFAULT CHARSET=utf8mb4;",
]
CREATE_STEP = [
    "CREATE TABLE `step` (",
    "  `step_id` bigint NOT NULL,",
    "  `tx_id` bigint NOT NULL,",
    "  `step` int DEFAULT NULL,",
    "  `label` varchar(512) DEFAULT NULL,",
    "  `time_active` bigint DEFAULT NULL,",
    "  `bytes` bigint DEFAULT NULL,",
    "  `start_ts` datetime(6) DEFAULT NULL,",
    "  KEY `ix_step_tx` (`tx_id`)",
    ") ENGINE=InnoDB DEFAULT CHARSET=utf8mb4;",
]

# Each literal as written in a dump, and the value it stands for.
LITERALS = [
    ("NULL", None),
    ("'NULL'", "NULL"),
    ("''", ""),
    ("'a),(b'", "a),(b"),
    ("'it\\'s'", "it's"),
    ("'o''k'", "o'k"),
    ("'x\\ny'", "x\ny"),
    ("'c:\\\\'", "c:\\"),
    ("'tab\\there'", "tab\there"),
    ("'\\\\n stays'", "\\n stays"),
]


def lines_of(spark, files):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, text string")


def test_literals_and_layout(spark):
    tuples = ",".join(f"({i + 1},'agent-x',7,0,{lit},'2026-03-02 10:00:00.123456')" for i, (lit, _) in enumerate(LITERALS))
    files = {"run_a.sql": ["-- comment", "SET NAMES utf8mb4;", *CREATE_TX, f"INSERT INTO `tx` VALUES {tuples};"]}
    parsed = dump.parse_dump(lines_of(spark, files))
    got = {r.tx_id: r.err_msg for r in parsed.rows("tx").collect()}
    assert got == {i + 1: value for i, (_, value) in enumerate(LITERALS)}
    row = parsed.rows("tx").where("tx_id = 1").first()
    assert row.script_id == 7 and row.success == 0
    assert row.start_ts == datetime(2026, 3, 2, 10, 0, 0, 123456)
    assert parsed.rejects.count() == 0


def test_column_list_crlf_rejects_and_unknown_tables(spark):
    long_tuples = ",".join(f"({i},1,1,'step\\'s label {i}',{i % 977},{i},'2026-03-02 10:00:00')" for i in range(1, 17001))
    files = {
        "Run_B.SQL": [
            *[t + "\r" for t in CREATE_STEP],
            "INSERT INTO `tx` (`err_msg`,`tx_id`,`success`,`script_id`,`start_ts`,`agent`) VALUES "
            "('boom',5,0,3,'2026-03-03 00:00:00','lg'),(NULL,6,1,3,NULL,'lg');\r",
            f"INSERT INTO `step` VALUES {long_tuples};\r",
            "INSERT INTO `step` VALUES (1,2,1,'ok',5,6,NULL),(2,2,1,'bad','n/a',6,NULL),(3,2,1,'x',7,8,'not a time');",
            "INSERT INTO `audit_log` VALUES (1,'loader','start');",
            "INSERT INTO `step` VALUES (4,2,1,'cut',5,6,NULL),(5,2,1,'cu",
        ]
    }
    assert len(files["Run_B.SQL"][11]) > 1_000_000
    parsed = dump.parse_dump(lines_of(spark, files))
    tx = {r.tx_id: (r.script_id, r.success, r.err_msg, r.start_ts) for r in parsed.rows("tx").collect()}
    assert tx == {5: (3, 0, "boom", datetime(2026, 3, 3)), 6: (3, 1, None, None)}
    steps = parsed.rows("step")
    assert steps.count() == 17001
    assert steps.where("tx_id = 1 and step_id = 17000").first().label == "step's label 17000"
    rejects = sorted((r.line_no, r.tuple_no, r.table_name, r.reason) for r in parsed.rejects.collect())
    assert rejects == [(13, 2, "step", "bad_value"), (13, 3, "step", "bad_value"), (15, None, "step", "unparsable")]
    bad = parsed.rejects.where("tuple_no = 2").first().tuple_text
    assert bad == "(2,2,1,'bad','n/a',6,NULL)"
    counts = {(r.table_name): (r.rows_loaded, r.rows_rejected) for r in parsed.load_counts().collect()}
    assert counts == {"scripts": (0, 0), "tx": (2, 0), "step": (17001, 3), "object": (0, 0)}


def test_missing_layout_is_rejected_not_dropped(spark):
    files = {"c.sql": ["INSERT INTO `scripts` VALUES (1,'t','n','owner');"]}
    parsed = dump.parse_dump(lines_of(spark, files))
    assert parsed.rows("scripts").count() == 0
    assert parsed.rejects.count() == 1


def test_table_schemas_and_run_names(spark):
    files = {"LT_1.SQL": CREATE_TX, "lt_1.sql": CREATE_STEP, "lt_2.sql": ["-- empty"]}
    schemas = dump.dump_table_schemas(lines_of(spark, files))
    got = [(r.table_name, r.ordinal, r.column_name, r.declared_type)
           for r in schemas.where("file_name = 'LT_1.SQL'").orderBy("ordinal").collect()]
    assert got == [("tx", 1, "tx_id", "bigint"), ("tx", 2, "agent", "varchar(64)"), ("tx", 3, "script_id", "bigint"),
                   ("tx", 4, "success", "int"), ("tx", 5, "err_msg", "mediumtext"),
                   ("tx", 6, "start_ts", "datetime(6)")]
    names = {r.file_name: (r.run_name, r.n_lines, r.n_files_in_run) for r in run_files(lines_of(spark, files)).collect()}
    assert names == {"LT_1.SQL": ("lt_1", 9, 2), "lt_1.sql": ("lt_1", 10, 2), "lt_2.sql": ("lt_2", 1, 1)}


def test_insert_in_any_case_and_without_back_quotes(spark):
    files = {"000012.sql": [*CREATE_TX, "insert into tx (tx_id, script_id, success) values (1,7,1),(2,7,0);",
                            "Insert Into `tx` Values (3,'a',7,1,NULL,'2026-03-02 10:00:00');", "insert into tx values (4,'a"]}
    parsed = dump.parse_dump(lines_of(spark, files))
    assert {(r.tx_id, r.script_id, r.success) for r in parsed.rows("tx").collect()} == {(1, 7, 1), (2, 7, 0), (3, 7, 1)}
    assert [r.reason for r in parsed.rejects.collect()] == ["unparsable"]
