with periods as (select * from ref_setup where source_table = 'billperiod'),
days as (
    select unnest(generate_series(min(start_date), max(end_date), interval 1 day))::date as run_date from periods
)
select markets.bsp_code, run_date,
       (select bill_period from periods
        where bsp_code = markets.bsp_code and bill_period is not null and run_date between start_date and end_date
        order by start_date, bill_period limit 1) as bill_period
from (select distinct bsp_code from periods where bsp_code is not null) markets, days
