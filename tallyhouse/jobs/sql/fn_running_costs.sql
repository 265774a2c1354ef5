-- Each step takes the average cost p to retained * p + own_cost. Returns the steps with what all earlier ones do
-- to the cost together, found by doubling in n log n.
(steps ARRAY<STRUCT<day: DATE, block: STRING, own_cost: DOUBLE, retained: DOUBLE>>)
RETURNS ARRAY<STRUCT<day: DATE, block: STRING, own_cost: DOUBLE, retained: DOUBLE>>
RETURN aggregate(
    sequence(0, int(log2(greatest(size(steps) - 1, 1)))),
    transform(steps, (step, i) -> named_struct(
        'day', step.day, 'block', step.block,
        'own_cost', if(i = 0, 0D, steps[i - 1].own_cost), 'retained', if(i = 0, 1D, steps[i - 1].retained)
    )),
    (spans, level) -> transform(spans, (span, i) -> if(i < shiftleft(1, level), span, named_struct(
        'day', span.day, 'block', span.block,
        'own_cost', span.own_cost + span.retained * spans[i - shiftleft(1, level)].own_cost,
        'retained', span.retained * spans[i - shiftleft(1, level)].retained
    )))
)
