-- Landed calls delivered more than once, per feed.
select 'fixtures' as feed, poll_id, count(*) as copies from fixture_calls group by poll_id having count(*) > 1
union all
select 'standings', poll_id, count(*) from standing_calls group by poll_id having count(*) > 1
union all
select 'squads', poll_id, count(*) from squad_calls group by poll_id having count(*) > 1
union all
select 'players', poll_id, count(*) from player_calls group by poll_id having count(*) > 1
