"""Link tool calls to their results and write them as canonical JSON.

Calls and results are joined by conversation and call id, ordered so that every
call follows those it builds on, checked against the tools' parameters, and
serialised with sorted keys.  Other turns are written beside them, so that no
text of a conversation is lost.  Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginledger.llm.storage import materialise

KEY = ["conv_id", "call_id"]
#: The names that a tool's parameters may give the JSON type of the variant ``{}``.
JSON_TYPES = """case when schema_of_variant({0}) = 'BIGINT' then array('integer', 'number')
                     when schema_of_variant({0}) rlike '^(DECIMAL|DOUBLE|FLOAT)' then array('number')
                     else array(lower(regexp_extract(schema_of_variant({0}), '^[A-Z]+', 0))) end"""


def call_depths(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, depth``: 0 for calls that build on no other, else one more than the deepest of those.

    Ids in ``after`` that name no call are left out.  Calls that wait for each
    other in a circle, or for such calls, have a NULL depth.

    Every call keeps the longest way to each call it waits for, and to a call
    that waits for none (``needs`` NULL).  A round leads ways to a call that
    waits for at most one other past it, to where that one leads.  This halves
    chains, so their rounds grow with the logarithm of their length.
    """
    nodes = calls.groupBy(*KEY).agg(F.array_distinct(F.flatten(F.collect_set("after"))).alias("after"))
    nodes = materialise(nodes.where("call_id is not null"), "calls")
    known = nodes.select("conv_id", F.col("call_id").alias("needs"))
    links = nodes.select(*KEY, F.explode("after").alias("needs")).join(known, ["conv_id", "needs"])
    ways = materialise(nodes.select(*KEY).join(links, KEY, "left").select(
        *KEY, "needs", F.when(F.col("needs").isNull(), 0.0).otherwise(1.0).alias("length")), "call-links")
    longest = nodes.count()
    waits = F.col("needs").isNotNull()
    while True:
        # Calls that wait for at most one other: how far they are from it, and from a start.
        passed = materialise(ways.groupBy("conv_id", F.col("call_id").alias("needs")).agg(
            F.count("needs").alias("n"), F.max("needs").alias("next"), F.max(F.when(waits, F.col("length"))).alias("to_next"),
            F.max(F.when(~waits, F.col("length"))).alias("to_start")).where("n <= 1").drop("n"), "passed-calls")
        led = ways.where(waits).join(passed.withColumn("passed", F.lit(True)), ["conv_id", "needs"], "left")
        if led.where("passed").isEmpty():
            break
        onward = F.expr("""inline(filter(array(
            named_struct('to', if(passed, next, needs), 'far', length + if(passed, to_next, 0)),
            named_struct('to', cast(null as string), 'far', length + to_start)), way -> way.far is not null))""")
        moved = led.select(*KEY, onward).union(ways.where(~waits).select(*KEY, "needs", "length"))
        # No way without a circle is longer than there are calls.
        circle = F.col("far") > longest
        ways = materialise(moved.select(*KEY, F.when(~circle, F.col("to")).alias("needs"),
                                        F.when(circle, float("inf")).otherwise(F.col("far")).alias("length"))
                           .groupBy(*KEY, "needs").agg(F.max("length").alias("length")), "call-links")
    deepest = ways.groupBy(*KEY).agg(F.count("needs").alias("open"), F.max("length").alias("length"))
    return deepest.select(*KEY, F.when((F.col("open") == 0) & (F.col("length") <= longest), F.col("length").cast("int")).alias("depth"))


def write_messages(messages: DataFrame) -> DataFrame:
    """Rows like those of calls for ``messages``: ``conv_id, turn, call_id, role, content, problems``."""
    written = F.to_json(F.struct("content", "role"), {"ignoreNullFields": "false"})
    return messages.select("conv_id", "turn", "call_id", F.lit(None).cast("int").alias("depth"), "problems", written.alias("json"))


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """One row per call with its result, problems and canonical JSON, and one per other turn.

    ``calls``: ``conv_id, turn, call_id, name, arguments`` (JSON text), ``after``
    (ids of calls it builds on).  ``results``: ``conv_id, turn, call_id,
    content``; of several for one call the first counts.  ``parameters``:
    ``tool, parameter, type`` (``string``, ``integer``, ``number``, ``boolean``,
    ``array`` or ``object``; integers are numbers too) and ``required``.
    ``messages``: ``conv_id, turn, role, content`` of turns that are neither.
    Messages, and results that no call takes, get rows of their own.

    Returns ``conv_id, turn, call_id, depth, problems, json``.  Ordered by depth
    and turn, every call follows those it builds on.  Calls without a known id
    are kept without depth or result.  Arguments that are no JSON are written
    as the text they are, NULL ones as null.  Repeated calls each get a row.
    """
    called = calls.select(*KEY, F.lit(True).alias("called")).distinct()
    results = materialise(results.select("conv_id", "turn", "call_id", "content").join(called, KEY, "left").withColumn(
        "place", F.row_number().over(Window.partitionBy(*KEY).orderBy("turn", "content"))), "results")
    answers = results.where("called and place = 1").select(*KEY, "content", F.lit(True).alias("answered"))
    others = results.where("called is null or place > 1").withColumn("role", F.lit("tool")).withColumn(
        "problems", F.array(F.when(F.col("called"), "call has a result").otherwise("no call")))
    if messages is not None:
        others = others.unionByName(messages.withColumn("call_id", F.lit(None).cast("string"))
                                    .withColumn("problems", F.array().cast("array<string>")), allowMissingColumns=True)
    tools = parameters.groupBy(F.col("tool").alias("name")).agg(
        F.collect_list(F.struct("parameter", "type", "required")).alias("expected"))
    joined = (calls.select("conv_id", "turn", "call_id", "name", "arguments").join(answers, KEY, "left")
              .join(call_depths(calls), KEY, "left").join(tools, "name", "left")
              .withColumn("given", F.expr("try_parse_json(arguments)"))
              .withColumn("values", F.expr("try_cast(given as map<string, variant>)")))
    problems = F.expr(f"""array_sort(array_compact(concat(
        array(if(values is null, 'arguments are no JSON object', null), if(expected is null, 'unknown tool', null),
              if(answered is null, 'no result', null), if(depth is null, 'no order', null)),
        coalesce(transform(filter(expected, p -> p.required and not map_contains_key(values, p.parameter)),
                           p -> concat('missing ', p.parameter)), array()),
        coalesce(transform(filter(expected, p -> not array_contains(
                               {JSON_TYPES.format('values[p.parameter]')}, p.type)),
                           p -> concat('wrong type of ', p.parameter)), array()),
        coalesce(transform(array_except(map_keys(values), transform(expected, p -> p.parameter)),
                           k -> concat('unexpected ', k)), array()))))""")
    written = F.to_json(F.struct(F.expr("coalesce(given, cast(arguments as variant))").alias("arguments"), F.col("call_id").alias("id"), "name",
                                 F.col("content").alias("result")), {"ignoreNullFields": "false"})
    return joined.select("conv_id", "turn", "call_id", "depth", problems.alias("problems"), written.alias("json")).union(
        write_messages(others))
