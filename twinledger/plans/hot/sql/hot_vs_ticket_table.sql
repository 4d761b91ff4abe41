with in_files as (
    select side, document, trnc, count(*) as tickets, sum(tdam) as tdam from hot_ticket_table group by all
), in_table as (
    select side, trim(air_code, ' ') || trim(doc_num, ' ') as document, trnc, count(*) as tickets, sum(tdam) as tdam
    from loaded_tickets
    where air_code is not null and doc_num is not null and trnc is not null
    group by all
)
select side, document, trnc,
       case when f.tickets is null then 'not_in_file' when t.tickets is null then 'not_in_table'
            when f.tickets <> t.tickets then 'count' when f.tdam <> coalesce(t.tdam, 0) then 'amount' end as problem,
       coalesce(f.tickets, 0) as file_tickets, coalesce(t.tickets, 0) as table_tickets,
       coalesce(f.tdam, 0) as file_tdam, coalesce(t.tdam, 0) as table_tdam
from in_files f full join in_table t using (side, document, trnc)
where problem is not null
