select table_name, source_table, side, bsp_code, load_date, bill_period, count(*) as stored_rows,
       count(distinct whole_row) as distinct_rows, coalesce(sum(amount), 0)::decimal(38, 2) as amount
from (select 'opr_inputfile_log' as table_name, null::varchar as source_table, side, bsp_code,
             start_datetime::date as load_date, bill_period, l::varchar as whole_row, 0::decimal(18, 2) as amount
      from opr_inputfile_log l
      union all
      select 'bsd_ticket', null, t.side, t.bsp_code, l.start_datetime::date, l.bill_period, t::varchar, bal_pay
      from bsd_ticket t left join opr_inputfile_log l on t.side = l.side and t.inputfile_log_seq = l.inputfile_log_seq
      union all
      select 'sta_billing', source_table, side, bsp_code, null, bill_period, p::varchar, billed_amount
      from sta_billing p)
group by all
