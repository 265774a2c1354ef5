-- Position and moving weighted-average cost after every approved movement but each customer's first.
--
-- A catalog view can neither checkpoint nor call Python, so this is the prefix scan of operators/moving_cost.py
-- in SQL, over three levels: the movements of a block, the blocks of a day, and the days. A block is a day's
-- movements whose ids begin alike. Only tables of one row per day are handled whole or broadcast. While no day
-- needs more than one block, the middle level is left unused.
WITH approved AS (
    SELECT transaction_date, transaction_id, customer_id, transaction_type, qtty, price
    FROM {namespace}.v_transactions
    WHERE transaction_status = 'approved'
),
-- Whole rows are compared, so that both sides of the join read the same columns and share one scan and shuffle.
later AS (
    SELECT * EXCEPT (customer_id), left(transaction_id, {id_prefix}) AS block
    FROM approved
    ANTI JOIN (SELECT min(struct(*)) AS opening FROM approved GROUP BY customer_id)
        ON transaction_id = opening.transaction_id
        AND (transaction_date, transaction_id, customer_id, transaction_type, qtty, price) <= opening
),
-- A change counts in billionths of a unit, as a whole number, so that sums keep all their digits. The number of
-- partitions is stated because adaptive execution merges them by their bytes, and these narrow rows take much work.
movements AS (
    SELECT * EXCEPT (exact), CASE
        WHEN exact IS NULL OR price >= double('infinity')
            THEN raise_error('Quantity or price out of range in transaction ' || transaction_id)
        ELSE if(transaction_type = 'buy', 1, -1) * (floor(exact) * 1000000000 + bigint(exact % 1 * 1000000000))
    END AS change
    FROM (
        SELECT *, try_cast(qtty AS DECIMAL(38, 9)) AS exact
        FROM (SELECT /*+ REPARTITION({partitions}, transaction_date, block) */ * FROM later)
    )
),

-- Position: the running sum of the changes, lifted by the deepest that this sum has been below zero.
netted AS (
    SELECT *, min(net) OVER so_far AS low
    FROM (SELECT *, sum(change) OVER so_far AS net FROM movements)
    WINDOW so_far AS (PARTITION BY transaction_date, block ORDER BY transaction_id ROWS UNBOUNDED PRECEDING)
),
block_nets AS (
    SELECT transaction_date, block, sum(change) AS net, min(net) AS low FROM netted GROUP BY ALL
),
nets_in_day AS (
    SELECT *, min(net_before + low) OVER earlier AS low_before
    FROM (SELECT *, coalesce(sum(net) OVER earlier, 0) AS net_before FROM block_nets)
    WINDOW earlier AS (PARTITION BY transaction_date ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
day_nets AS (
    SELECT transaction_date, '' AS block, sum(net) AS net, min(net_before + low) AS low FROM nets_in_day GROUP BY ALL
),
day_units AS (
    SELECT transaction_date, block, net_before - least(0, min(net_before + low) OVER earlier) AS units_in
    FROM (SELECT *, coalesce(sum(net) OVER earlier, 0) AS net_before FROM {per_day}_nets)
    WINDOW earlier AS (ORDER BY transaction_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
block_units AS (
    SELECT /*+ BROADCAST(day_units) */
        transaction_date, nets_in_day.block, net_before + greatest(units_in, -low_before) AS units_in
    FROM nets_in_day
    LEFT JOIN day_units USING (transaction_date)
),
-- This grouping and the last show Catalyst that blocks are unique, so a query that needs no balance skips the work.
positions AS (
    SELECT *, net + greatest(units_in, -low) AS units
    FROM netted
    LEFT JOIN (SELECT transaction_date, block, max(units_in) AS units_in FROM {per_block}_units GROUP BY ALL)
        USING (transaction_date, block)
),

-- Cost: a buy adds its share of the price and fades the former cost by exp(-fade), and a buy into an empty
-- position starts a new stretch. Within a stretch the cost is thus the running sum of share * exp(faded),
-- divided by exp(faded). To stay within the range of a double, that sum restarts in every era of 300, and
-- what is left of the last cost before the restart is added.
fading AS (
    SELECT
        transaction_id, transaction_date, transaction_type, qtty, price, block, units / 1e9 AS units_held,
        if(change > 0, change / units * price, 0D) AS share,
        count_if(change > 0 AND units_before = 0) OVER so_far AS stretch,
        sum(if(change > 0 AND units_before > 0, ln(units / units_before), 0D)) OVER so_far AS faded
    FROM (
        SELECT
            * EXCEPT (change, units),
            double(change) AS change, double(units) AS units, double(units - change) AS units_before
        FROM positions
    )
    WINDOW so_far AS (PARTITION BY transaction_date, block ORDER BY transaction_id ROWS UNBOUNDED PRECEDING)
),
recent AS (
    SELECT *, sum(share * scale) OVER (
        PARTITION BY transaction_date, block, stretch, era ORDER BY transaction_id ROWS UNBOUNDED PRECEDING
    ) / scale AS recent_cost
    FROM (SELECT *, floor(faded / 300) AS era, exp(faded - 300 * floor(faded / 300)) AS scale FROM fading)
),
own_costs AS (
    SELECT
        *,
        recent_cost + coalesce(older.recent_cost * exp(older.faded - faded), 0D) AS own_cost,
        if(stretch = 0, exp(-faded), 0D) AS retained
    FROM (
        SELECT *, max_by((recent_cost, faded), transaction_id) OVER (
            PARTITION BY transaction_date, block, stretch
            ORDER BY era RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS older
        FROM recent
    )
),
block_steps AS (
    SELECT transaction_date AS day, block, max_by(own_cost, transaction_id) AS own_cost, min(retained) AS retained
    FROM own_costs
    GROUP BY ALL
),
steps_in_day AS (
    SELECT day, {namespace}.fn_running_costs(steps) AS before, element_at(steps, -1) AS last
    FROM (SELECT day, sort_array(collect_list((day, block, own_cost, retained))) AS steps FROM block_steps GROUP BY day)
),
day_steps AS (
    SELECT
        day, '' AS block,
        last.own_cost + last.retained * element_at(before, -1).own_cost AS own_cost,
        last.retained * element_at(before, -1).retained AS retained
    FROM steps_in_day
),
day_costs AS (
    SELECT day, block, own_cost AS cost_in
    FROM (
        SELECT {namespace}.fn_running_costs(steps) AS before
        FROM (SELECT sort_array(collect_list((day, block, own_cost, retained))) AS steps FROM {per_day}_steps)
    )
    LATERAL VIEW OUTER inline(before) step
),
block_costs AS (
    SELECT /*+ BROADCAST(day_costs) */ day, step.block, own_cost + retained * cost_in AS cost_in
    FROM (SELECT inline_outer(before) FROM steps_in_day) AS step
    LEFT JOIN day_costs USING (day)
)
SELECT
    transaction_id, transaction_date, transaction_type, qtty, price,
    round(units_held * 100) / 100 AS estoque_acumulado,
    if(units_held > 0, round((own_cost + retained * cost_in) * 100) / 100, 0D) AS preco_medio
FROM own_costs
LEFT JOIN (SELECT day AS transaction_date, block, max(cost_in) AS cost_in FROM {per_block}_costs GROUP BY ALL)
    USING (transaction_date, block)
