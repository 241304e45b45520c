"""Test graph operators and the doctor and patient analyses using them against brute force."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import count, pairwise
from string import ascii_lowercase, ascii_uppercase

import pytest

from carehouse.analytics.network import care_teams
from carehouse.model.operational import APPOINTMENTS, PATIENTS, VISIT_KEY
from carehouse.operators import graphs
from carehouse.queries.analytics import doctor_communities, doctor_patient_flow_rank
from carehouse.queries.quality import orphan_patient_matches
from tests.support import VISIT_DATE, to_multiset, edit_distance, make_df, read_rows


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return f"{data_root}/sf0.01" if request.param == "sample" else odd_dir


def reference_page_rank(nodes, weights, iterations):
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not out_weights[n]) / len(nodes)
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_connected_components_handles_long_chains_and_stars(spark):
    chain, star = range(3000), range(5000, 9000)
    edges = [
        *pairwise(chain),
        *((7000, leaf) for leaf in star),
        (7, 7),
        (-1, -1),
        (-2, -3),
    ]
    nodes_by_component = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "source long, target long")
    for node, component in graphs.connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-3, -2},
        set(chain),
        set(star),
    ]


def test_page_rank_matches_reference_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(graphs, "BROADCAST_NODES", 1)
    weights = {("a", "b"): 3, ("a", "dead end"): 1, ("b", "dead end"): 2}
    nodes = ["a", "b", "dead end", "isolated"]
    scores_df = graphs.page_rank(
        spark.createDataFrame(zip(nodes), "node string"),
        spark.createDataFrame(
            [(*e, w) for e, w in weights.items()], ["source", "target", "weight"]
        ),
        iterations=4,
    )
    assert dict(scores_df.collect()) == pytest.approx(
        reference_page_rank(nodes, weights, 4), rel=1e-12
    )


def test_flow_rank_matches_twenty_reference_iterations(spark, data_dir):
    visits = [
        row
        for row in read_rows(data_dir, APPOINTMENTS)
        if row["status"] == "Completed"
        and all(row[name] is not None for name in VISIT_KEY)
    ]
    paths = defaultdict(list)
    for row in sorted(
        visits, key=lambda row: (row["appointmentdate"], row["appointmentid"])
    ):
        paths[row["patientfullname"], row["patientbirthdate"]].append(
            row["doctorfullname"]
        )
    weights = Counter(
        (a, b) for path in paths.values() for a, b in pairwise(path) if a != b
    )
    doctors = {row["doctorfullname"] for row in visits}

    ranked_rows = doctor_patient_flow_rank(spark, data_dir).collect()
    assert {row.doctor_name: row.inflow for row in ranked_rows} == {
        doctor: sum(w for (_, target), w in weights.items() if target == doctor)
        for doctor in doctors
    }
    assert {row.doctor_name: row.score for row in ranked_rows} == pytest.approx(
        reference_page_rank(doctors, weights, 20), rel=1e-12
    )


def test_detects_synthetic_teams_despite_duty_doctor_and_placeholder_patient(spark):
    rng = random.Random(5)
    teams = [[f"{letter}{n}" for n in range(6)] for letter in "ABCD"]
    team_doctors = [doctor for team in teams for doctor in team]
    paths = {
        f"patient {n}": rng.choices([*teams[n % 4], "duty"], k=8) for n in range(200)
    }
    paths.update({"stand-in": rng.choices(team_doctors, k=800), "loyal": ["alone"] * 2})
    rows = [
        {
            "patientfullname": name,
            "doctorfullname": doctor,
            "appointmentdate": VISIT_DATE + timedelta(n),
        }
        for name, path in paths.items()
        for n, doctor in enumerate(path)
    ]
    rows += [
        {"doctorfullname": None},
        {"doctorfullname": "A0", "patientfullname": None},
    ]

    rows_by_doctor = {
        row.doctor_name: row
        for row in care_teams(make_df(spark, APPOINTMENTS, *rows)).collect()
    }
    assert set(rows_by_doctor) == {*team_doctors, "duty", "alone"}
    for team in teams:
        assert {rows_by_doctor[doctor].team for doctor in team} == {team[0]}
    assert (
        min(rows_by_doctor[doctor].cohesion for doctor in team_doctors)
        > 0.5
        > rows_by_doctor["duty"].cohesion
    )
    assert tuple(rows_by_doctor["alone"]) == ("alone", "alone", 1, None)


def test_teams_are_not_merged_when_duty_doctor_is_seen_between_all_visits(spark):
    def detect_teams(paths):
        rows = [
            {
                "patientfullname": str(n),
                "doctorfullname": doctor,
                "appointmentdate": visit_date,
            }
            for n, path in enumerate(paths)
            for visit_date, doctor in zip(
                (VISIT_DATE + timedelta(days) for days in count()), path
            )
        ]
        return to_multiset(
            care_teams(make_df(spark, APPOINTMENTS, *rows)), "doctor_name", "team"
        )

    paths = [
        " duty ".join(f"{team}{n}" for n in range(4)).split() for team in "AB" * 10
    ]
    assignments = detect_teams(paths)
    assert set(assignments) > {
        (f"{team}{n}", f"{team}0") for team in "AB" for n in range(4)
    }
    assert detect_teams(map(sorted, paths)) == assignments


def test_label_propagation_converges(spark):
    rng = random.Random(2)
    weights = {
        tuple(sorted(rng.sample(range(150), 2))): rng.randint(1, 9) for _ in range(500)
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = spark.createDataFrame(rows, ["source", "target", "weight"])
    labels = dict(
        graphs.label_propagation(spark.range(150).toDF("node"), edges_df).collect()
    )
    degrees, votes = Counter(), defaultdict(Counter)
    for edge, weight in weights.items():
        degrees.update(dict.fromkeys(edge, weight))
    for (a, b), weight in weights.items():
        votes[a][labels[b]] += weight / (degrees[a] * degrees[b]) ** 0.5
        votes[b][labels[a]] += weight / (degrees[a] * degrees[b]) ** 0.5
    assert all(
        label_votes[labels[n]] > max(label_votes.values()) - 1e-6
        for n, label_votes in votes.items()
    )


def test_orphan_patients_match_nearest_registered_name(spark, data_dir):
    to_lower = str.maketrans(ascii_uppercase, ascii_lowercase)
    patients = [
        row for row in read_rows(data_dir, PATIENTS) if row["fullname"] is not None
    ]
    registered_keys = {(row["fullname"], row["birthdate"]) for row in patients}
    appointment_counts = Counter(
        (row["patientfullname"], row["patientbirthdate"])
        for row in read_rows(data_dir, APPOINTMENTS)
    )
    expected = Counter()
    for (name, birth_date), count in appointment_counts.items():
        if None not in (name, birth_date) and (name, birth_date) not in registered_keys:
            candidates = [
                (
                    edit_distance(
                        name.translate(to_lower), row["fullname"].translate(to_lower)
                    ),
                    *row.values(),
                )
                for row in patients
                if row["birthdate"] == birth_date
            ]
            distance, patient_id, matched_name, *_ = min(
                (c for c in candidates if c[0] <= 2), default=[None] * 3
            )
            expected[name, birth_date, count, patient_id, matched_name, distance] += 1

    assert {row[-1] for row in expected} >= {None, 0, 1}
    assert to_multiset(orphan_patient_matches(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "job", [doctor_patient_flow_rank, doctor_communities, orphan_patient_matches]
)
def test_empty_tables_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
