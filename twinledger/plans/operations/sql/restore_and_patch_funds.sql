select fund_agt_seq, agent_seq, fund_code, ins_cal_method, 'MOD' as last_act_typ, 'patch' as last_act_user,
       timestamp '2024-02-16 00:00:00' as last_act_date
from ref_instrustfund_agt left join ref_agent using (agent_seq)
