from cadence.plans.orders import flows


def test_flows_by_hand(spark):
    rows = [
        ("1", "pay", "a", 5), ("1", "create", "", 5),  # at equal times, the creation comes first
        ("2", "pay", "b", 9), ("2", "create", "", 1), ("2", "pay", "b", 9),  # a repeated line
        ("10", "pay", "c", 1), ("10", "create", "", 2),
        ("3", " pay", "d", 1), ("3", "Refund", "", 1),
    ]
    events = spark.createDataFrame(rows, "order_id string, event_type string, tx_id string, event_ms long")
    got = {tuple(r) for r in flows(events).collect()}
    assert got == {("create,pay", 2, 0.5, "1"), ("pay,create", 1, 0.25, "10"), (" pay,Refund", 1, 0.25, "3")}
    assert flows(events.where("false")).count() == 0
