select distinct log.bsp_code, create_date::date as run_date, concat(location, distributed_name) as path
from opr_report_log log
join ref_setup company
  on company.source_table = 'pca' and company.bsp_code = log.bsp_code and company.pca_code = log.parti_code
join ref_setup term on term.source_table = 'pca_fmt' and term.pca_seq = company.pca_seq
join ref_setup kind on kind.source_table = 'glbpca_fmt' and kind.glbpca_fmt_seq = term.glbpca_fmt_seq
where output_group = 'CSI' and status = 'COMPLETED' and file_size > 0 and kind.file_format = 'CSI'
  and term.effective_from <= create_date::date
  and (term.effective_to is null or term.effective_to >= create_date::date)
