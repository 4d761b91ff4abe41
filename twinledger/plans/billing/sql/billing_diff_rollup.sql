select (1 + (bsp_code is not null)::int + (bill_period is not null)::int + (air_code is not null)::int) as level, *
from (select curr_code, bsp_code, bill_period, air_code, sum(old_billed) as old_billed,
             sum(new_billed) as new_billed, sum(diff) as net_diff, sum(abs(diff)) as gross_diff,
             count(*) as cells, count(*) filter (diff <> 0) as broken_cells
      from billing_cells
      group by curr_code, rollup (bsp_code, bill_period, air_code))
