"""Growing files, decoded names and address summaries on small made-up input."""

import datetime as dt
import os

from domainsignals.operators.idn import decode_label, decoded_names, show
from domainsignals.plans.address_churn import AddressSummaries
from domainsignals.sources.growing_files import GrowingFiles


def test_appended_lines_arrive_once_and_whole(spark, scratch):
    os.makedirs(f"{scratch}/in")
    spark.dataSource.register(GrowingFiles)
    content = "first\r\n\nzwei é\n" + "x" * 50 + "\n last\nopen".encode().decode()
    data = content.encode()
    cuts = [0, 3, 14, 40, 60, len(data)]
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        with open(f"{scratch}/in/day", "ab") as out:
            out.write(data[a:b])
        if k == 2:
            with open(f"{scratch}/in/other", "ab") as out:
                out.write(b"o\n")
        (spark.readStream.format("growing_files").option("split_bytes", 7).load(f"{scratch}/in").writeStream.format("parquet")
         .option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start(f"{scratch}/out").awaitTermination())
    rows = sorted((r.file, r.byte_offset, r.line) for r in spark.read.parquet(f"{scratch}/out").collect())
    want, at = [], 0
    for line in data.split(b"\n")[:-1]:
        want.append(("day", at, line.decode()))
        at += len(line) + 1
    assert rows == [*want, ("other", 0, "o")]


def test_labels_decode_as_they_were_encoded(spark):
    for text in ("bücher", "пример", "例え", "a-b-ñ", "ü"):
        assert decode_label("xn--" + text.encode("punycode").decode()) == text
    assert decode_label("xn---abc") is None and decode_label("xn--ééé") is None and decode_label("xn--99999999") is None
    assert show("www.XN--bcher-kva.test") == ("www.bücher.test", 0) and show("xn--99999999.a") == ("xn--99999999.a", 1)


def test_mixed_scripts_show_lookalikes(spark):
    lookalike = "xn--" + "pаypal".encode("punycode").decode()  # the second letter is Cyrillic
    names = [f"{lookalike}.test", "пример.test", "plain.test", "日本ひらカナ.test", "xn--99999999.test", None]
    found = {r.domain: r for r in decoded_names(spark.createDataFrame([(n,) for n in names], "domain string")).collect()}
    assert set(found) == {names[0], names[1], names[3], names[4]}
    assert (found[names[0]].shown, found[names[0]].scripts, found[names[0]].mixed) == ("pаypal.test", ["Cyrillic", "Latin"], True)
    assert (found[names[1]].scripts, found[names[1]].mixed) == (["Cyrillic", "Latin"], False)
    assert not found[names[3]].mixed and found[names[4]].undecoded == 1


def test_a_day_needs_its_records_and_the_summaries_before(spark, scratch):
    def records(*rows):
        rows = [(k, d, "a", v, 60, dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)) for k, (d, v, n) in enumerate(rows)]
        return spark.createDataFrame(rows, "record_id long, domain string, rtype string, value string, ttl long, observed_at timestamp")

    summaries = AddressSummaries(spark, f"{scratch}/sketches")
    summaries.add(records(("A.test", "1", 0), ("a.test", "2", 0), ("a.test", "1", 1), ("b.test", "", 1)))
    summaries.add(records(("a.test", "3", 29), ("a.test", "3", 29)))
    summaries.add(records(("a.test", "4", 30)))
    start = dt.date(2026, 3, 1)
    everything = {(r.domain, (r.day - start).days): r.addresses_30d for r in summaries.addresses().collect()}
    assert everything == {("a.test", 0): 2, ("a.test", 1): 2, ("a.test", 29): 3, ("a.test", 30): 3}
    assert [r.addresses_30d for r in summaries.addresses(dt.date(2026, 3, 31)).collect()] == [3]
