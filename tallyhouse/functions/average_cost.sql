-- Adding to an array copies it, so the movements are folded in chunks of about the cube root of their number.
-- The inner fold stacks up the states of one chunk, newest first; the outer one collects the chunks.
CREATE OR REPLACE {kind} {name}(types ARRAY<STRING>, qtds ARRAY<DOUBLE>, prices ARRAY<DOUBLE>)
RETURNS ARRAY<STRUCT<estoque: DOUBLE, pm: DOUBLE>>
COMMENT 'Position and moving weighted-average cost after each movement; null for malformed arguments.'
RETURN CASE WHEN
    array_size(types) = array_size(qtds)
    AND array_size(types) = array_size(prices)
    AND forall(qtds || prices, x -> x IS NULL OR abs(x) < double('infinity'))
THEN transform(
    aggregate(
        filter(sequence(0, size(types), int(cbrt(size(types))) + 16), start -> start < size(types)),
        array(array(named_struct('units', 0D, 'cost', 0D))),
        (chunks, start) -> chunks || array(aggregate(
            transform(
                sequence(start, least(start + int(cbrt(size(types))) + 16, size(types)) - 1),
                i -> named_struct('type', types[i], 'units', coalesce(qtds[i], 0D), 'price', coalesce(prices[i], 0D))
            ),
            slice(element_at(chunks, -1), -1, 1),
            (states, move) -> array(CASE
                WHEN move.type = 'buy' THEN named_struct(
                    'units', states[0].units + move.units,
                    'cost', if(
                        states[0].units + move.units > 0,
                        (states[0].units * states[0].cost + move.units * move.price) / (states[0].units + move.units),
                        0D
                    )
                )
                WHEN states[0].units - move.units > 0
                    THEN named_struct('units', states[0].units - move.units, 'cost', states[0].cost)
                ELSE named_struct('units', 0D, 'cost', 0D)
            END) || states,
            states -> reverse(slice(states, 1, size(states) - 1))
        )),
        chunks -> slice(flatten(chunks), 2, size(types))
    ),
    -- Two decimals, halves upward; rint alone takes them to the even neighbour.
    state -> named_struct(
        'estoque', (rint(state.units * 100) + int(state.units * 100 - rint(state.units * 100) = 0.5D)) / 100,
        'pm', (rint(state.cost * 100) + int(state.cost * 100 - rint(state.cost * 100) = 0.5D)) / 100
    )
) END
