select * exclude (kind, cash_tax_diff, card_tax_diff, toca_diff)
from participant_differences
where kind = 'AIRLINE'
  and (presence <> 'both' or balance_diff <> 0 or cash_diff <> 0 or card_diff <> 0 or adm_diff <> 0
       or refund_diff <> 0 or acm_diff <> 0 or commission_diff <> 0 or toca_diff <> 0 or issue_commission_diff <> 0)
