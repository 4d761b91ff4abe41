with tickets as (
    select file_name, side, first_line_no,
           arg_min(trim(text, ' '), line_no) filter (field = 'BKS24.TDNR') as document,
           arg_min(text, line_no) filter (field = 'BKS24.TRNC') as trnc,
           arg_min(text, line_no) filter (field = 'BKS24.DAIS') as issued,
           arg_min(text[1:3], line_no) filter (field = 'BKS30.CUTP') as curr_code,
           nullif(coalesce(arg_min(trim(text, ' '), line_no) filter (field = 'BKS45.RTDN'),
                           arg_min(trim(text, ' '), line_no) filter (field = 'BKS46.ORIT')), '') as related_document,
           sum(if(field = 'BKS30.TDAM', amount, 0)) as tdam,
           sum(if(field in ('BKS30.TMFA1', 'BKS30.TMFA2', 'BKS30.TMFA3'), amount, 0)) as tax_total,
           sum(if(field = 'BKS39.EFCO', amount, 0)) as commission,
           sum(if(field = 'BKP84.REMT', amount, 0)) as remittance,
           sum(if(field = 'BKP84.FPAM' and by_card, amount, 0)) as card_amount
    from (select *, bool_or(field = 'BKP84.FPTP' and text like 'CC%') over (partition by file_name, side, line_no)
                        as by_card
          from hot_field_values)
    group by file_name, side, first_line_no
)
select file_name, side, agent_code, section_name, document, trnc,
       if(regexp_full_match(issued, '[0-9]{6}'), try_strptime('20' || issued, '%Y%m%d')::date, null) as issue_date,
       curr_code, related_document, tdam, tax_total, commission, remittance, card_amount
from hot_kept_sections
join tickets using (file_name, side, first_line_no)
semi join (select * from hot_sectioned_records where open_kind = 'BKT') using (file_name, side, first_line_no)
where document is not null
