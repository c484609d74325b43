SELECT response_id, run_id, city, verdict, if(verdict = 'ok', len(times), 0)::INT AS hours
FROM ({{judged_responses}})
