with recursive breaks as (
    select bsp_code, bill_period, curr_code, air_code, trim(agent_code, ' ') as agent_code, sum(diff) as amount
    from billing_cells
    where agent_code is not null
    group by all
    having amount <> 0
), links as (
    select distinct bsp_code, bill_period, curr_code, a.air_code as member, b.air_code as neighbour
    from breaks a join breaks b using (bsp_code, bill_period, curr_code, agent_code)
), reached as (
    select bsp_code, bill_period, curr_code, air_code, air_code as member from breaks
    union
    select bsp_code, bill_period, curr_code, air_code, neighbour
    from reached join links using (bsp_code, bill_period, curr_code, member)
)
select bsp_code, bill_period, curr_code, first_air_code, count(*) as breaks, count(distinct air_code) as airlines,
       count(distinct agent_code) as agents, sum(amount) as net_diff, sum(abs(amount)) as gross_diff
from breaks
join (select * exclude (member), min(member) as first_air_code from reached group by all)
    using (bsp_code, bill_period, curr_code, air_code)
group by all
