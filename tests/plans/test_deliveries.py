"""Tests for report bursts, digests and feeds: recipient routing and idempotent reruns."""

from datetime import date, datetime
from pathlib import Path

from ledgerloom.plans.access.review import access_review, access_review_digest
from ledgerloom.plans.access.roster import group_roster_merge
from ledgerloom.plans.feeds import customs, treasury
from ledgerloom.plans.feeds.replay import TreasuryStore, failed_file_replay
from ledgerloom.plans.subscriptions.delivery import (
    subscription_export_matrix,
    subscription_outbox,
)
from ledgerloom.plans.timecards.burst import timecard_burst
from ledgerloom.plans.timecards.labor import timecard_missing_digest
from ledgerloom.plans.timecards.mail import timecard_mail_burst
from ledgerloom.plans.timecards.pages import timecard_page_plan
from ledgerloom.sinks import SUPPORT, read_outbox_parts, read_periods
from ledgerloom.streaming.arrivals import treasury_feed_stream
from tests.inputs import (
    make_drive_file,
    make_export_file,
    make_list_entries,
    make_timecard_file,
)
from tests.outputs import archived, read_current_workbooks, collect_outbox
from tests.support import assert_rows_equal
from tests.workbooks import make_workbook

# All people, addresses and workbooks here are fictional, and some files are intentionally truncated.
FLOWS_WORKBOOK = make_workbook(
    ["Update time", "Flow", "Desk"], [datetime(2024, 5, 7, 8, 9, 10), '+A-"B"', "C-1"]
)


def test_access_review_filters_members_and_routes_digests(spark, data, out_dir):
    yesterday = datetime(2024, 11, 28, 23, 59)
    data.add(
        "employees",
        [
            {"employee_num": 1, "last_name": "<Lee>", "supervisor_num": 2},
            {"employee_num": 2},
        ],
    )
    overrides = [
        {},
        {"group_name": "run"},
        {"group_name": "unwatched"},
        {"employee_num": 2},
        {"is_member": "TRUE"},
    ]
    overrides += [
        {"employee_type": None},
        {"employee_type": "Account"},
        {"created_at": datetime(2024, 11, 29)},
    ]
    overrides += [
        {
            "group_name": "run",
            "feed": "roster",
            "is_admin": "true",
            "email_domain": "labs.example",
        }
    ] * 2
    defaults = {
        "group_name": "orphan",
        "employee_num": 1,
        "is_member": "true",
        "employee_type": "Staff",
    }
    data.add(
        "group_members", overrides, feed="intake", created_at=yesterday, **defaults
    )

    groups = ["orphan", "run", "run"]
    assert_rows_equal(
        access_review(spark, data.path, groups=groups).drop("action_text"),
        [
            ("orphan", None, 1, " <Lee>", " ", 1),
            ("run", "@labs.example;@labs.example", 1, " <Lee>", " ", 1),
        ],
    )
    for _ in range(2):
        access_review_digest(spark, data.path, groups=groups, out_dir=out_dir)
    messages = collect_outbox(spark, out_dir)
    assert [message.to_addr for message in messages] == [
        SUPPORT,
        "@mail.example;@mail.example",
    ]
    assert "<td> &lt;Lee&gt;</td>" in messages[0].body


def test_large_group_digest_is_queued_as_one_multipart_message(spark, data, out_dir):
    data.add(
        "employees",
        [{"employee_num": n, "last_name": f"N{n}"} for n in range(2500)],
        supervisor_num=0,
    )
    defaults = {
        "group_name": "all",
        "feed": "intake",
        "is_member": "true",
        "employee_type": "Staff",
    }
    data.add(
        "group_members",
        [{"employee_num": n} for n in range(2500)],
        created_at=datetime(2024, 11, 1),
        **defaults,
    )
    [digest] = access_review_digest(
        spark, data.path, groups=["all"], out_dir=out_dir
    ).collect()
    [message] = collect_outbox(spark, out_dir)
    assert (message.subject, message.body) == (
        "Action Required: Remove Member(s) from all",
        digest.body_html,
    )
    assert (
        message.body.count("<table"),
        message.body.count("<tr>"),
        message.body.count("</html>"),
    ) == (1, 2501, 1)
    parts_df = read_outbox_parts(spark, f"{out_dir}/outbox").select(
        "message_id", "subject", "part_no"
    )
    assert_rows_equal(
        parts_df,
        [(message.message_id, message.subject, part_no) for part_no in (1, 2, 3)],
    )


def test_roster_merge_is_idempotent(spark, small_data, out_dir):
    first_run_rows = group_roster_merge(spark, small_data, out_dir).collect()
    assert_rows_equal(group_roster_merge(spark, small_data, out_dir), first_run_rows)


def test_leaders_with_colliding_file_names_get_separate_workbooks(spark, data, out_dir):
    leaders = ["Lee, Sam", "Team 1", "Team 2"]
    data.add(
        "burst_lists",
        make_list_entries(
            "timecard", *leaders, "Lee, Sam", "No Cards", "No Teams", None
        ),
    )
    teams = [{"leader": name} for name in [*leaders, "No Cards"]] + [
        {"leader": "Lee, Sam", "period_label": "later"}
    ]
    data.add(
        "subleader_export",
        make_export_file("teams", teams, []),
        period_label="Week Ending - 24/11",
    )
    timecards = [{"leader_l2": name} for name in [*leaders, "No Teams"]]
    timecards.append({"leader_l2": "Lee, Sam", "task_category": "Run"})
    data.add("timecard_export", make_timecard_file("cards", timecards), chg_dept="007")

    assert timecard_burst(spark, data.path, out_dir=out_dir).count() == 4
    workbooks = read_current_workbooks(spark, f"{out_dir}/timecard_burst/workbooks")
    sheet = workbooks.pop("LeeSam.xlsx")["Week Ending-24_11"]
    assert [(row[10], row[14]) for row in sheet] == [
        ("Task Category", "Chg Dept"),
        ("Run", "007"),
        (None, "007"),
    ]
    assert sorted(
        workbook["Week Ending-24_11"][1][1] for workbook in workbooks.values()
    ) == ["Team 1", "Team 2"]
    failed_leaders = ["No Cards", "No Teams", "Team 1", "Team 2"]
    assert [m.subject for m in collect_outbox(spark, out_dir)] == [
        f"Action Required:{name}- Delivery Failed" for name in failed_leaders
    ]


def test_page_plan_without_dashboards_starts_with_team_pages(spark, data, out_dir):
    data.add("burst_lists", make_list_entries("timecard", "Lee, Sam", "No Teams"))
    teams = [{}, {"sub_leader": "Kim, A", "period_label": "x"}]
    data.add(
        "subleader_export", make_export_file("teams", teams, []), leader="Lee, Sam"
    )
    assert_rows_equal(
        timecard_page_plan(spark, data.path, out_dir=out_dir).select(
            "page_no", "period_label", "url"
        ),
        [
            (n, None, f"/views/Hours/TeamDetail.pdf?L2=Lee%20Sam&L3={team}")
            for n, team in ((1, ""), (2, "Kim%20A"))
        ],
    )
    assert [message.body for message in collect_outbox(spark, out_dir)] == [
        "File not generated for No Teams"
    ]


def test_weekly_email_requires_both_attachments_and_is_queued_once(
    spark, data, out_dir
):
    data.add(
        "burst_lists",
        make_list_entries("timecard", "Lee, Sam"),
        to_addr="lee@mail.example",
    )
    for name in ("LeeSam.pdf", "LeeSam.xlsx", "Unrelated.pdf"):
        data.add("drive_files", [make_drive_file("timecard_out", name)])
        timecard_mail_burst(spark, data.path, out_dir=out_dir)
    assert [(m.to_addr, m.attachments) for m in collect_outbox(spark, out_dir)] == [
        (SUPPORT, []),
        ("lee@mail.example", ["LeeSam.pdf", "LeeSam.xlsx"]),
    ]
    assert archived(spark, out_dir) == [
        "LeeSam_2024-11-29_06_00_00.pdf",
        "LeeSam_2024-11-29_06_00_00.xlsx",
    ]


def test_missing_timecard_digest_uses_requested_week(spark, data, out_dir):
    data.add(
        "employees",
        [{"employee_num": n, "first_name": name} for n, name in enumerate("AB")],
        supervisor_num=0,
    )
    data.add(
        "timecard_export",
        make_timecard_file("cards", [{"employee_num": 1, "time_card_dt": "1/1/2024"}]),
    )
    digest_df = timecard_missing_digest(spark, data.path, date(2024, 1, 7), out_dir)
    assert_rows_equal(digest_df, [(0, "A ", 1, "<ul><li>A </li></ul>")])
    assert [message.body for message in collect_outbox(spark, out_dir)] == [
        "<ul><li>A </li></ul>"
    ]


def test_subscriptions_route_messages_and_report_file_name_collisions(
    spark, data, out_dir
):
    data.add(
        "burst_lists",
        make_list_entries("subscription", "A/B", "Team 1", "Team 2"),
        to_addr="usual",
        wednesday_addr="more",
    )
    no_dashboards_df = subscription_outbox(spark, data.path).filter("entry_id = 1")
    assert_rows_equal(
        no_dashboards_df.select("outcome", "missing_file"), [("missing", None)] * 2
    )

    data.add(
        "dashboards",
        make_list_entries("subscription", None, "Roles", column="dashboard"),
    )
    data.add(
        "drive_files",
        [
            make_drive_file("subscription_out", name)
            for name in ("AFB_Roles.png", "Team_Roles.png")
        ],
    )
    for _ in range(2):
        subscription_outbox(spark, data.path, out_dir=out_dir)
    assert [m.to_addr for m in collect_outbox(spark, out_dir)] == [
        SUPPORT,
        SUPPORT,
        "more",
        SUPPORT,
        SUPPORT,
        "usual",
    ]
    assert archived(spark, out_dir) == [
        f"AFB_Roles_2024-11-{day}_06_00_00.png" for day in (27, 28)
    ]

    subscription_export_matrix(spark, data.path, out_dir=out_dir)
    collisions_df = read_periods(
        spark, f"{out_dir}/subscription_export_matrix/collisions"
    )
    assert_rows_equal(collisions_df.select("view_name"), [("Team 1",), ("Team 2",)])


def test_customs_feed_converts_workbooks_on_disk_to_csv(spark, tmp_path, out_dir):
    for folder in ("inbox", "registry"):
        (tmp_path / folder).mkdir()
    (tmp_path / "registry" / "formats.txt").write_bytes(
        ",,,É_B_C_D,2\n,,,é_b_c_d,5\n".encode("latin-1")
    )
    workbook = make_workbook(
        ["Preamble"],
        ["Entry\nDate", "Note"],
        [datetime(2024, 5, 7), 'a, "b"\t'],
        [],
        [None, None, 1.5],
    )
    (tmp_path / "inbox" / "é_b_c_d_1.xlsx").write_bytes(workbook)
    (tmp_path / "inbox" / "cut.xlsx").write_bytes(workbook[:50])

    assert (
        customs.customs_feed(spark, str(tmp_path), "inbox", out_dir=out_dir).count()
        == 3
    )
    [path] = Path(out_dir).rglob("*.csv")
    assert (path.name, path.read_text()) == (
        "é_b_c_d_1.csv",
        'Entry Date,Note,\n05/07/2024,"a, ""b"" ",\n,,1.5\n',
    )
    outcomes_df = read_periods(spark, f"{out_dir}/customs_feed/files").select(
        "outcome", "files_found", "files_converted"
    )
    assert_rows_equal(outcomes_df, [("converted", 2, 1), ("unreadable", 2, 1)])
    assert len(list((tmp_path / "inbox").iterdir())) == 2


def test_loaded_files_are_archived_once(spark, data, out_dir):
    data.add(
        "drive_files",
        [
            make_drive_file("customs", name)
            for name in ("a.csv", "a.xlsx", "b.csv", "c.csv")
        ],
    )
    data.add(
        "drive_files",
        [make_drive_file("manifest", "load", b"a.csv\na.csv\nB.csv\nc.csv")],
    )
    for day in (28, 29):
        assert (
            customs.customs_archive(
                spark, data.path, date(2024, 11, day), out_dir
            ).count()
            == 3
        )
    timestamp = "2024-11-28_06_00_00"
    assert archived(spark, out_dir) == [
        f"a_{timestamp}.csv",
        f"a_{timestamp}.xlsx",
        f"c_{timestamp}.csv",
    ]
    assert collect_outbox(spark, out_dir)[0].body == "File Not Found: c.xlsx"


def test_treasury_feed_retries_only_failed_workbooks(spark, tmp_path, out_dir):
    (tmp_path / "treasury").mkdir()
    (tmp_path / "treasury" / "a.xlsx").write_bytes(FLOWS_WORKBOOK)
    for day, content, expected_file in (
        (28, FLOWS_WORKBOOK[:100], "a.xlsx"),
        (29, FLOWS_WORKBOOK, "b.xlsx"),
    ):
        (tmp_path / "treasury" / "b.xlsx").write_bytes(content)
        result_df = treasury.treasury_feed(
            spark, str(tmp_path), run_date=date(2024, 11, day), out_dir=out_dir
        )
        assert_rows_equal(result_df.select("file_name"), [(expected_file,)])
    csv_files = sorted(
        (path.name, path.read_text()) for path in Path(out_dir).rglob("*.csv")
    )
    assert csv_files == [
        (name, 'Update time,Flow,Desk\n08:09:10," +A -""B""",C-1\n')
        for name in ("a.csv", "b.csv")
    ]


def test_replay_retries_files_the_stream_failed_to_convert(spark, tmp_path, out_dir):
    landing_dir = tmp_path / "treasury"
    landing_dir.mkdir()
    for name, content in {
        "prompt": FLOWS_WORKBOOK,
        "late": FLOWS_WORKBOOK[:100],
        "wrong": make_workbook(["Flow"]),
    }.items():
        (landing_dir / f"{name}.xlsx").write_bytes(content)
    assert treasury_feed_stream(spark, str(tmp_path), out_dir=out_dir).count() == 1

    (landing_dir / "late.xlsx").write_bytes(FLOWS_WORKBOOK)
    for _ in range(2):
        status_df = failed_file_replay(spark, str(tmp_path), out_dir=out_dir)
    assert_rows_equal(
        status_df,
        [("prompt.xlsx", 1, 1, 1), ("late.xlsx", 2, 2, 1), ("wrong.xlsx", 3, None, 0)],
    )
    assert (
        TreasuryStore.open(spark, out_dir).tries().filter("run_no = 3").first().detail
        == "No column Update time"
    )
