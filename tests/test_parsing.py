"""Listing records of every dialect normalized into the common offer schema.

Names follow the known spellings of listings; prices, ids and products are made up for the tests.
"""

from __future__ import annotations

import pytest

from conftest import page_rows
from offerlens.operators import feeds
from offerlens.sources.pages import validate_envelopes


def flat(cpu, cores, vendor, memory, mtype, disks, price):
    return {"cpu_vendor_short": cpu, "cpu_cores": cores, "cpu_vendor": vendor, "memory": memory,
            "memory_type": mtype, "disk_desc": disks, "price": price}


def nested(description, cores, ghz, volume, disks, price, location="msk-1", **cpu_extra):
    hardware = {"cpu": {"description": description, "number_cores": cores, "items": [{"ghz": ghz, **cpu_extra.pop("item", {})}],
                        **cpu_extra},
                "ram": {"volume": volume}, "hard_drive": disks}
    return {"common": {"location": location, "conditions": {"items": [{"prices": {"current": price}}]}},
            "hardware": hardware}


def offers_of(spark, pages, mode="reference"):
    rows = feeds.normalized_offers(page_rows(spark, pages), mode).orderBy("page_id", "pos").collect()
    return [r.asDict() for r in rows]


def spec(r):
    return (r["cpu_model_1"], r["cpu_model_2"], r["cpu_gen"], r["cpu_count"], r["cores"], r["frequency"],
            r["ram"], r["ram_type"], (r["hdd_size"], r["ssd_size"], r["nvme_size"]), r["gpu"], r["gpu_count"],
            r["price"])


def test_flat_records(spark):
    body = {"body": [
        flat("AMD Ryzen 7 5768", 8, "AMD Ryzen 7 5768, 3.2 ГГц", 16000, "DDR4 ECC", "2 x 512 ГБ NVMe", "1500"),
        flat("Intel Xeon E3-1236", 4, "Intel Xeon E3-1236, 2.6-3.4 ггц", 8000, "DDR4", "1 x 1 ТБ HDD", 1000),
        flat("2xAMD EPYC 7551", 64, "AMD EPYC 7551, 2.0 ггц", 64000, "DDR4", "1 x 500 ГБ SSD + 1 x 1 ТБ HDD", "9"),
        flat("Intel Xeon E5-2630 v3", 8, "Intel Xeon E5-2630 v3, 2.4 ггц", 32000, "DDR4",
             "2 x 1 ТБ SSD + 1 x GeForce GTX 1080", "5"),
    ]}
    got = [spec(r) for r in offers_of(spark, [(1, " Alturo ", "flat", body)])]
    assert got == [
        ("RYZEN", "7", "5768", 1, 8, 3.2, 16, "DDR4", (0, 0, 1024), None, 0, 1500.0),
        ("XEON", "E3", "1236", 1, 4, 2.6, 8, "DDR4", (1000, 0, 0), None, 0, 1000.0),
        ("EPYC", None, "7551", 2, 64, 2.0, 64, "DDR4", (1000, 500, 0), None, 0, 9.0),
        ("XEON", "E5", "2630V3", 1, 8, 2.4, 32, "DDR4", (0, 2000, 0), "GTX 1080", 1, 5.0),
    ]


def test_flat_provider_and_date(spark):
    body = {"body": [flat("Intel Xeon E3-1236", 4, "x, 2.6", 8000, "DDR4", "1 x 1 ТБ HDD", 1000)]}
    row = offers_of(spark, [(7, " ALTURO", "flat", body)])[0]
    assert row["provider"] == "alturo" and str(row["date"]) == "2024-06-01"
    assert row["datacenter"] is None and len(row["id_config"]) == 64


def test_repeated_disk_groups_by_mode(spark):
    body = {"body": [flat("Intel Xeon E3-1236", 4, "x, 2.6", 8000, "DDR4",
                          "2 x 480 ГБ SSD + 1 x 240 ГБ SSD", 1000)]}
    pages = [(1, "alturo", "flat", body)]
    assert offers_of(spark, pages)[0]["ssd_size"] == 240
    assert offers_of(spark, pages, "corrected")[0]["ssd_size"] == 1200


def test_base_records(spark):
    body = {"response": [
        nested("Xeon E5-2640v4", 10, "2.4", 16, {"description": "240Gb SSD"}, 35000),
        nested("E-2263G", 8, "3.6", "128", {"description": "1tb hdd + 1tb ssd + 1tb nvme"}, 42700.0),
        nested("2xGold 5234", 48, "3.0", 256, {"description": "2×2tb sas + 960gb ssd"}, 15200.0),
        nested("i9-9900k", 8, "3.6", 64, {"description": "2x960gb ssd"}, 100),
    ]}
    got = [spec(r) for r in offers_of(spark, [(2, "brevik", "base", body)])]
    assert got == [
        ("XEON", "E5", "2640V4", 1, 10, 2.4, 16, None, (0, 240, 0), None, 0, 35000.0),
        ("XEON", "E", "2263G", 1, 8, 3.6, 128, None, (1000, 1000, 1000), None, 0, 42700.0),
        ("GOLD", None, "5234", 2, 48, 3.0, 256, None, (4000, 960, 0), None, 0, 15200.0),
        ("CORE", "I9", "9900K", 1, 8, 3.6, 64, None, (0, 1920, 0), None, 0, 100.0),
    ]


def sale(name, disks, graphics, ram_type="DDR4 ECC REG"):
    rec = nested("Xeon E5-2640v4", 10, "2.4", 16, {"items": disks}, 35000, number=1, item={"name": name})
    rec["hardware"]["ram"]["type"] = ram_type
    rec["hardware"]["graphics"] = graphics
    return rec


def test_sale_records(spark):
    body = {"response": [
        sale("Intel Xeon E5-2640v4 2.4GHz (10 cores)", [{"name": "480Gb NVMe SSD", "volume": "480", "count": 1}],
             {"items": "RTX A5000", "number": 1}),
        sale("Intel Xeon E5-2640v4 2.4GHz", [{"name": "SATA SSD", "volume": "480", "count": 1}],
             {"items": "GeForce RTX 3080 Ti ATX", "number": 2}),
        sale("Intel Xeon E5-2640v4 2.4GHz", [{"name": "hdd", "volume": "480", "count": "2"},
                                             {"name": "ssd", "volume": "960", "count": 1},
                                             {"name": "nvme", "volume": "1000", "count": 2}], None),
    ]}
    del body["response"][2]["hardware"]["graphics"]
    got = [spec(r) for r in offers_of(spark, [(3, "brevik", "sale", body)])]
    assert got == [
        ("XEON", "E5", "2640V4", 1, 10, 2.4, 16, "DDR4", (0, 0, 480), "RTX A5000", 1, 35000.0),
        ("XEON", "E5", "2640V4", 1, 10, 2.4, 16, "DDR4", (0, 480, 0), "GEFORCE RTX 3080", 2, 35000.0),
        ("XEON", "E5", "2640V4", 1, 10, 2.4, 16, "DDR4", (960, 960, 2000), None, 0, 35000.0),
    ]


CARD = ('<div class="b-dedicated-servers-list-item__content">'
        '<span class="b-dedicated-servers-list-item__title">Аренда сервера 2 x Intel Xeon Gold 6240</span>'
        '<span class="b-dedicated-servers-list-item__subtitle">36 ядер, 2.6 ГГц</span>'
        '<div class="b-dedicated-servers-list-item__ram">128 ГБ DDR4 </div>'
        '<div class="b-dedicated-servers-list-item__hdd">2 x 960 ГБ SSD<br>2 x 4 ТБ SATA</div>'
        '<div class="b-dedicated-servers-list-item__current-price">24&nbsp;500 ₽</div>'
        '<span class="b-dedicated-servers-list-item__address">&nbsp;Москва </span></div>')


def test_html_cards(spark):
    page = f"<html><body><div>{CARD}</div><p>no card</p>{CARD.replace('6240', '6230')}</body></html>"
    rows = offers_of(spark, [(4, "cendra", "html", page)])
    assert [spec(r) for r in rows] == [
        ("XEON", "GOLD", g, 2, 36, 2.6, 128, "DDR4", (8000, 1920, 0), None, 0, 24500.0) for g in ("6240", "6230")]
    assert rows[0]["datacenter"] == "Москва"


def test_markup_sums_every_mention(spark):
    card = CARD.replace("2 x 960 ГБ SSD<br>2 x 4 ТБ SATA", "2 x 1.5 тб hdd | 1 x 512 гб ssd, 2 x 0.5 тб nvme")
    rows = offers_of(spark, [(5, "cendra", "html", f"<div>{card}</div>")])
    assert (rows[0]["hdd_size"], rows[0]["ssd_size"], rows[0]["nvme_size"]) == (3000, 512, 1000)


def test_envelopes(spark):
    record = flat("Intel Xeon E3-1236", 4, "x, 2.6", 8000, "DDR4", "1 x 1 ТБ HDD", 1000)
    pages = page_rows(spark, [
        (1, "alturo", "flat", {"body": [record]}),
        (2, "alturo", "flat", {"data": [record]}),
        (3, "alturo", "flat", {"body": 1000}),
        (4, "alturo", "flat", '{"body": [1, 2'),
        (5, "brevik", "base", {"response": []}),
        (6, "brevik", "base", None),
    ])
    got = {r.page_id: (r.valid, r.reason, r.n_records) for r in validate_envelopes(pages).collect()}
    assert got == {1: (True, None, 1), 2: (False, "missing_key", None), 3: (False, "not_a_list", None),
                   4: (False, "not_json", None), 5: (True, None, 0), 6: (False, "fetch_failed", None)}


def test_quoted_price_passes_contract(spark):
    rec = flat("Intel Xeon E3-1236", 4, "x, 2.6", "8000", "DDR4", "1 x 1 ТБ HDD", 1000)
    rows = offers_of(spark, [(1, "alturo", "flat", {"body": [rec]})])
    assert rows[0]["price"] == 1000.0 and rows[0]["ram"] == 8


@pytest.mark.parametrize("mode", ["reference", "corrected"])
def test_equal_keys_share_an_id(spark, mode):
    rec = flat("Intel Xeon E3-1236", 4, "x, 2.6", 8000, "DDR4", "1 x 1 ТБ HDD", 1000)
    other = dict(rec, price=2000)
    rows = offers_of(spark, [(1, "alturo", "flat", {"body": [rec, other]}), (2, "ALTURO", "flat", {"body": [rec]})],
                     mode)
    assert len({r["id_config"] for r in rows}) == 1


@pytest.mark.parametrize("text,expected", [
    ("Intel Xeon E5-2630 v3", ("XEON", "E5", "2630V3", 1)),
    ("2xEPYC 7551", ("EPYC", None, "7551", 2)),
    ("2 x Xeon Gold 6348", ("XEON", "GOLD", "6348", 2)),
    ("RYZEN 5-3600", ("RYZEN", "5", "3600", 1)),
    ("Xeon E-2288G", ("XEON", "E", "2288G", 1)),
    ("Core i9-9900k", ("CORE", "I9", "9900K", 1)),
    ("Xeon W2255", ("XEON", "W", "2255", 1)),
])
def test_cpu_names(spark, text, expected):
    rec = flat(text, 8, "x, 3.0", 8000, "DDR4", "1 x 1 ТБ HDD", 1000)
    row = offers_of(spark, [(1, "alturo", "flat", {"body": [rec]})])[0]
    assert (row["cpu_model_1"], row["cpu_model_2"], row["cpu_gen"], row["cpu_count"]) == expected


def test_gpu_names_by_mode(spark):
    rec = flat("Intel Xeon E3-1236", 4, "x, 2.6", 8000, "DDR4", "1 x 1 ТБ SSD + 2 x GeForce RTX 3080 Ti", 1000)
    pages = [(1, "alturo", "flat", {"body": [rec]})]
    ref, cor = offers_of(spark, pages)[0], offers_of(spark, pages, "corrected")[0]
    assert (ref["gpu"], ref["gpu_count"]) == ("RTX 3080 TI", 2)
    assert (cor["gpu"], cor["gpu_count"]) == ("RTX 3080", 2)


def test_latest_page_per_slot(spark):
    import datetime as dt

    from offerlens.sources.pages import latest_listing_pages
    t0 = dt.datetime(2024, 5, 1)
    rows = [  # page_id, provider, region, page_no, fetched, received, status, body
        (1, "brevik", "msk-1", 1, t0, t0, 200, "{}"),
        (2, "BREVIK ", "msk-1", 1, t0 + dt.timedelta(days=1), t0 + dt.timedelta(days=9), 200, "{}"),
        (3, "brevik", "msk-1", 1, t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=2), 500, None),
        (4, "brevik", None, 1, t0, t0, 200, "{}"),
        (5, "brevik", None, 1, t0, t0, 200, "{}"),
    ]
    pages = spark.createDataFrame(
        [(p, prov, "base", reg, no, f, r, s, b) for p, prov, reg, no, f, r, s, b in rows],
        "page_id bigint, provider string, dialect string, region string, page_no int, fetched_at timestamp, "
        "received_at timestamp, http_status int, body string")
    got = sorted((r.region or "", r.page_id) for r in latest_listing_pages(pages).collect())
    assert got == [("", 5), ("msk-1", 2)]


def test_cards_are_handed_on_before_the_batch_ends(monkeypatch):
    from offerlens.sources import html_cards
    monkeypatch.setattr(html_cards, "HELD_CARDS", 5)
    card = f'<div class="{html_cards.CARD_CLASS}"><span class="{html_cards.CLASS_PREFIX}title">Xeon</span></div>'
    pages = html_cards.pd.DataFrame({"page_id": range(10), "page_no": 1, "body": [card * 2] * 9 + [None]})
    frames = list(html_cards._cards_of_batches(iter([pages])))
    assert [len(frame) for frame in frames] == [6, 6, 6, 1]
    assert [page for frame in frames for page in frame["page_id"]] == [*sorted([*range(9)] * 2), 9]
