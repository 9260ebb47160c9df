"""A small test portfolio dominated by malformed and edge-case rows. All values are synthetic."""

import math
import random
from datetime import date, datetime, timedelta

from claimtide.schema import FEATURES
from tests.support import make_claim, month

POLICY_IDS = [
    *(f"P{number}" for number in range(25)),
    "p1",
    "P1 ",
    "",
    'P,"7"',
    "P\n8",
    "Ｐ",
    "𝐏",
]
PLAN_CODES = [
    "M-001",
    "M-002",
    "M-003",
    "M-003",
    "m-001",
    "M-002 ",
    "unknown",
    "",
    None,
]
DOMICILES = [
    "ALPHA",
    "ALPHA",
    "BETA",
    "Beta",
    "ÉTA",
    "ÉTA",
    "Ａ",
    "\U0001d400",
    "",
    None,
]
POLICY_DATES = [
    *(
        "19800101",
        "20000229",
        "20111230",
        "20200101",
        "20210101",
        "20210102",
        "20250101",
    ),
    *(
        "19000101",
        "18991231",
        "19900231",
        "1987",
        "20200101\n",
        "２０２００１０１",
        "",
        None,
    ),
]
BAD_CLAIM_DATES = [
    *(
        "2023-02-30",
        "2024-13-05",
        "9999-12-31",
        "1899-12-31",
        "2024-1-5",
        "2024-01-05T10:00:00",
    ),
    *(
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:60",
        " 2024-01-05",
        "2024-01-05\n",
        "pending",
        "",
    ),
    None,
]
AMOUNTS = [
    0,
    0,
    -1,
    "-0.9999",
    -500,
    500,
    "0.0001",
    "100.10",
    "100.10",
    "99999999.9999",
    None,
]
FORECAST_VALUES = [0.0, -3.2, 0.125, 0.135, 2.5, math.nan, math.inf, -math.inf, None]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, skewed so that one policy has a third of the claims."""
    rng = random.Random(seed)
    claims = [_random_claim(rng) for _ in range(900)]
    constant_claims = [
        make_claim(f"S{index}", "STEADY", month(index), "100.10") for index in range(16)
    ]
    short_series_claims = [
        make_claim(
            f"L{length}-{index}",
            f"SHORT{length}",
            month(2 * index - 9),
            10 * index + length,
        )
        for length in (1, 2, 3, 4, 5, 6, 7, 11, 12, 13, 14)
        for index in range(length)
    ]
    policies = [_random_policy(rng) for _ in range(45)]
    updates = [_random_update(rng, update_id) for update_id in range(150)]
    # Delete the only claim in one month, and upsert a claim into a month that has none.
    deleted_claim = make_claim("LONE", "P2", "2019-05-05")
    updates.append(
        {
            **make_claim("LONE", None, None, None),
            "update_id": 900,
            "change_type": "delete",
        }
    )
    updates.append(
        {
            **make_claim("NEW", "P2", "2018-01-01"),
            "update_id": 901,
            "change_type": "upsert",
        }
    )
    return {
        "policies": policies + policies[:4],
        "claims": [
            *claims,
            *claims[:40],
            *constant_claims,
            *short_series_claims,
            deleted_claim,
        ],
        "claim_updates": rng.sample(updates + updates[:10], len(updates) + 10),
        "outside_forecasts": _random_forecasts(rng),
        "scorer_weights": [
            {"target": target, "feature": feature, "weight": rng.uniform(-0.05, 0.08)}
            for target in ("frequency", "total_amount", "loss_ratio")
            for feature in ("intercept", "Trend", "holidays", *FEATURES[1:])
        ],
    }


def _random_policy(rng: random.Random) -> dict:
    return {
        "policy_id": rng.choice([*POLICY_IDS, "P0", "STEADY", "IDLE", None]),
        "plan_code": rng.choice(PLAN_CODES),
        "gender": rng.choice(["F", "M", "f", "", None]),
        "domicile": rng.choice(DOMICILES),
        "birth_date": rng.choice(POLICY_DATES),
        "effective_date": rng.choice(POLICY_DATES),
    }


def _random_claim(rng: random.Random) -> dict:
    admitted_at = datetime(2022, 6, 1) + timedelta(hours=rng.randrange(1180 * 24))

    def sample_date_string(offset_days: float) -> str | None:
        timestamp = admitted_at + timedelta(hours=int(24 * offset_days))
        if rng.random() < 0.15:
            return rng.choice(BAD_CLAIM_DATES)
        return str(rng.choice([timestamp, timestamp.date()]))

    def sample_amount() -> object:
        return rng.choice([rng.choice(AMOUNTS), round(rng.lognormvariate(8, 2), 2)])

    return make_claim(
        rng.choice([f"C{rng.randrange(700)}"] * 5 + [None]),
        "P0" if rng.random() < 1 / 3 else rng.choice([*POLICY_IDS, "STRANGER", None]),
        sample_date_string(0),
        sample_amount(),
        discharge_date=sample_date_string(rng.uniform(-1, 6)),
        paid_date=sample_date_string(rng.uniform(0, 60)),
        settlement=rng.choice(["C", "R", "c", "C ", None]),
        care_type=rng.choice(
            ["IP", "IP", "OP", "OP", "ip", "", None, f"X{rng.randrange(60)}"]
        ),
        icd_code=rng.choice(["J24.9", "N18", "n18", " A09", "İ10", "𝐊35", "", None]),
        hospital_cost=sample_amount(),
        received_at=datetime.combine(admitted_at.date(), datetime.min.time()).replace(
            day=1
        )
        + timedelta(days=rng.choice([-40, 0, 0, 20, 45, 400])),
    )


def _random_update(rng: random.Random, update_id: int) -> dict:
    claim_id = f"C{rng.randrange(640, 740)}"
    if rng.random() < 0.3:
        return make_claim(
            claim_id, None, None, None, update_id=update_id, change_type="delete"
        )
    return {
        **_random_claim(rng),
        "claim_id": claim_id,
        "update_id": update_id,
        "change_type": "upsert",
    }


def _random_forecasts(rng: random.Random) -> list[dict]:
    def sample_value(scale: float) -> float | None:
        return rng.choice(
            [rng.choice(FORECAST_VALUES), round(rng.uniform(0, scale), 3)]
        )

    return [
        {
            "forecaster": forecaster,
            "policy_id": policy_id,
            "month": month(index, date(2025, 3, 1)),
            "frequency": sample_value(3),
            "severity": sample_value(1e4),
            "total_amount": sample_value(rng.choice([1e3, 1e11])),
        }
        for forecaster, coverage in (
            ("actuary", 0.7),
            ("reinsurer", 0.5),
            (" Actuary", 0.1),
        )
        for policy_id in (
            "P0",
            "P3",
            "SHORT2",
            "SHORT3",
            "SHORT7",
            "ABSENT",
            *POLICY_IDS[-7:],
        )
        for index in range(10)
        if rng.random() < coverage
    ]
